"""Export manifests: text listings of ``size md5 url`` lines naming the export archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.functions.text import strip


def export_url(body: Column, marker: str = "export") -> Column:
    """URL of the first line with 3+ fields whose third contains ``marker`` (any case).

    Lines are split at line feeds (a trailing carriage return and surrounding
    white space are not part of a line), fields at runs of white space. Null
    when no line qualifies. Evaluated per manifest row, so no shuffle.
    """
    lines = F.transform(F.split(body, "\n", -1),
                        lambda l: F.split(strip(F.regexp_replace(l, "\r$", "")), r"(?U)\s+", -1))
    hits = F.filter(lines, lambda f: (F.size(f) >= 3)
                    & F.lower(F.get(f, 2)).contains(marker.lower()))
    return F.get(F.get(hits, 0), 2)


def export_urls(manifests: DataFrame) -> DataFrame:
    """(manifest_id, fetched_at, url) for every manifest that names an export archive."""
    return (manifests.select("manifest_id", "fetched_at", export_url(F.col("body")).alias("url"))
                     .where(F.col("url").isNotNull()))
