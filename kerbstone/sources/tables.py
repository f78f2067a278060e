"""Reading the source tables, raw tickets and the five lookups, and replacing files of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone import schemas, session
from kerbstone.plans.star import Lookups


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tickets(spark: SparkSession, folder: str, name: str = "tickets") -> DataFrame:
    return read_table(spark, folder, name)


def read_lookups(spark: SparkSession, folder: str) -> Lookups:
    """The five lookups, every column as text, in their declared column order."""
    tables = {}
    for name, schema in schemas.LOOKUP_SCHEMAS.items():
        df = read_table(spark, folder, name)
        tables[name] = df.select(*[df[f.name].cast("string").alias(f.name) for f in schema.fields])
    return Lookups.from_dict(tables)


def replace_files(spark: SparkSession, rows: DataFrame, files: list[str]) -> None:
    """Let each of ``files`` hold the ``rows`` that name it in ``file``, in the order of ``at``.

    New files are written to the work folder and then take the old ones' places by atomic
    renames. A file that no row names becomes an empty table.
    """
    fresh = session.work_dir(spark, "replaced")
    rows.withColumn("file", F.element_at(F.split("file", "/"), -1)).repartition(len(files), "file").sortWithinPartitions(
        "file", "at").drop("at").write.partitionBy("file").parquet(f"{fresh}/filled")
    rows.drop("file", "at").limit(0).write.parquet(f"{fresh}/empty")
    empty = spark.read.parquet(f"{fresh}/empty").inputFiles()[0]
    filled = spark.read.schema(rows.drop("at").schema).parquet(f"{fresh}/filled")
    written = {r[0]: r[1] for r in filled.select("file", "_metadata.file_path").distinct().collect()}

    jvm = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    overwrite = spark.sparkContext._gateway.new_array(jvm.Options.Rename, 1)
    overwrite[0] = jvm.Options.Rename.OVERWRITE
    for file in files:
        name, target = file.rsplit("/", 1)[1], jvm.Path(file)
        source = jvm.Path(written.get(name, f"{fresh}/emptied/{name}"))
        if name not in written:
            system = source.getFileSystem(conf)
            jvm.FileUtil.copy(system, jvm.Path(empty), system, source, False, conf)
        jvm.FileContext.getFileContext(target.toUri(), conf).rename(source, target, overwrite)
