"""The parking-ticket model: star builders, the load, audits and reports."""
