"""Item metadata for publishing tile packages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit

# Package file extension, and the description prefix and tags of the published item.
EXTENSION = ".vtpk"
DESCRIPTION = "vtpk layer: "
TAGS = "vtpk"


def build_package_items(listing: DataFrame) -> DataFrame:
    """Filter a file listing to tile packages and add each item's title, description and tags.

    The title is the file name without its extension. Empty or dot-only titles are filtered out.
    """
    stem = f"left(path, length(path) - {len(EXTENSION)})"
    return (
        listing.filter(col("path").endswith(EXTENSION))
        .selectExpr("*", f"substring_index({stem}, '/', -1) AS title")
        .filter("replace(title, '.') != ''")
        .withColumns(
            {"description": concat(lit(DESCRIPTION), "title"), "tags": lit(TAGS)}
        )
    )


def get_latest_per_title(items: DataFrame) -> DataFrame:
    """Return the latest package and total `n_files` per title, breaking ties by greatest path."""
    return (
        items.groupBy("title", "description", "tags")
        .agg(
            expr("max(struct(modified_at, path, size_bytes)) AS newest"),
            expr("sum(n_files) AS n_files"),
        )
        .select(
            "title",
            "newest.path",
            "newest.size_bytes",
            "newest.modified_at",
            "n_files",
            "description",
            "tags",
        )
    )
