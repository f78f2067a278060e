"""Chat formatting: conversations of typed content parts as training text with a loss mask.

A message is a list of parts: text, image, audio or document. A visitor turns them into
one string in order, where each attachment is a numbered placeholder; what the
placeholder refers to and how many tokens it expands to is recorded beside the text.
All of it is plain DataFrame functions.

A turn reads ``###role###text</turn>``. Every backslash, number sign, slash and bar is escaped
inside roles and texts, so no text, nor several texts side by side, can form a mark, and
the turns can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, TAIL = "###", "</turn>"
PART_FIELDS = {"type": "string", "text": "string", "uri": "string", "width": "int",
               "height": "int", "seconds": "double", "pages": "int"}
# Tokens that an attachment expands to in the model's input.
IMAGE_PATCH = 14
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\#/|])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def part(**values: Column) -> Column:
    """A content part with the given fields; the others are null."""
    return F.struct(*[values.get(f, F.lit(None)).cast(t).alias(f) for f, t in PART_FIELDS.items()])


def expanded_tokens(content: Column) -> Column:
    """How many tokens an attachment takes; unknown measures count as one patch, second or page."""
    def patches(side: str) -> Column:
        return F.ceil(F.coalesce(content[side], F.lit(1)) / IMAGE_PATCH)

    return (F.when(content["type"] == "image", patches("width") * patches("height"))
            .when(content["type"] == "audio", F.greatest(F.lit(1), F.ceil(
                F.coalesce(content["seconds"], F.lit(1.0)) * AUDIO_TOKENS_PER_SECOND)))
            .when(content["type"] == "document",
                  F.coalesce(content["pages"], F.lit(1)) * DOCUMENT_TOKENS_PER_PAGE)).cast("long")


def format_chats(messages: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, parts`` into one row per conversation.

    Returns ``conv_id``; ``formatted``; ``loss_mask``, the places (start from 1, length) of
    the assistant's content in code points; and ``attachments`` (number, type, uri,
    tokens, turn) in the order of their placeholders ``<|type:number|>``. Rows are taken
    by turn, ties by role and content, so repeated rows are turns of their own. Null
    roles, texts and lists of parts count as empty, and so do parts of other types.
    A null conv_id is a conversation of its own.
    """
    rows = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("parts", F.array().cast("array<" + messages.schema["parts"].dataType.elementType
                                           .simpleString() + ">")).alias("parts"))
    files = F.filter("parts", lambda p: p["type"].isin("image", "audio", "document"))
    rows = rows.withColumns({"files": files, "written": F.to_json("parts")})
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "written")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "position": F.row_number().over(in_order),
        "numbered": F.coalesce(F.sum(F.size("files")).over(earlier), F.lit(0))})

    def visit(content: Column, i: Column) -> Column:
        """The text of the part at ``i``, or its placeholder."""
        number = F.col("numbered") + F.size(F.filter(
            F.slice("parts", F.lit(1), i + 1), lambda p: p["type"].isin("image", "audio", "document")))
        return F.when(content["type"] == "text", escape(F.coalesce(content["text"], F.lit("")))).when(
            content["type"].isin("image", "audio", "document"),
            F.concat(F.lit("<|"), content["type"], F.lit(":"), number, F.lit("|>"))).otherwise("")

    rows = rows.select(
        "conv_id", "position", (F.lower("role") == "assistant").alias("learned"),
        F.concat(F.lit(HEAD), escape(F.col("role")), F.lit(HEAD)).alias("head"),
        F.array_join(F.transform("parts", visit), "").alias("content"),
        F.transform("files", lambda f, i: F.struct(
            (F.col("numbered") + i + 1).alias("number"), f["type"].alias("type"), f["uri"].alias("uri"),
            expanded_tokens(f).alias("tokens"), F.col("turn").alias("turn"))).alias("files"))
    length = F.length("head") + F.length("content") + len(TAIL)
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum(length).over(before), F.lit(0))
                           + F.length("head") + 1)
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "position", "learned", F.concat("head", "content", F.lit(TAIL)).alias("written"),
        F.struct("start", F.length("content").alias("length")).alias("place"), "files"))).alias("turns"))
    return turns.select(
        "conv_id", F.array_join("turns.written", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["place"]).alias("loss_mask"),
        F.flatten("turns.files").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as (role, text), with placeholders as they are."""
    turns = F.split(formatted, TAIL)
    fields = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.split(t, HEAD))
    return F.transform(fields, lambda f: F.struct(
        unescape(f[1]).alias("role"), unescape(f[2]).alias("text")))


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(
        loss_mask, lambda m: unescape(F.substring(formatted, m["start"], m["length"]))), "")


def text_messages(conversations: DataFrame) -> DataFrame:
    """Rows ``conv_id, turn, role, text`` as messages of a single text part."""
    content = part(type=F.lit("text"), text=F.coalesce("text", F.lit("")))
    return conversations.select("conv_id", "turn", "role", F.array(content).alias("parts"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` and digest what is read back from the result."""
    chats = format_chats(text_messages(conversations)).withColumns({
        "read": read_turns(F.col("formatted")),
        "masked": masked_text(F.col("formatted"), F.col("loss_mask"))})
    turns = F.array_join(F.transform(
        "read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"), F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
