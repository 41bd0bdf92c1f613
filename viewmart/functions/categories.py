"""App-to-category mapping and derived viewing category columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, coalesce, col, lit, struct, when


def duration_column(category: str) -> str:
    """Return the name of a category's watch time column."""
    return f"{category.lower()}_duration"


def with_most_watched(pivot_df: DataFrame, suffix: str = "_duration") -> DataFrame:
    """Add ``most_watch`` and ``top_duration``: the label and value of the largest column ending in ``suffix``.

    The label is the column name without the suffix. Ties go to the last label in code point order. Nulls are
    ignored; if all inputs in a row are null, both outputs are null.
    """
    measures = [
        when(
            col(f"`{name}`").isNotNull(),
            struct(col(f"`{name}`").alias("top"), lit(label).alias("label")),
        )
        for name in pivot_df.columns
        if (label := name.removesuffix(suffix)) != name and name != "top_duration"
    ]
    if not measures:
        raise ValueError(f"No column of {pivot_df.columns} ends in {suffix!r}")
    max_measure = array_max(array(*measures))
    return pivot_df.withColumns(
        {"most_watch": max_measure["label"], "top_duration": max_measure["top"]}
    )


class AppMapping:
    """A many-to-one mapping from apps to categories, defined by two parallel lists."""

    def __init__(self, apps: Sequence[str], categories: Sequence[str]):
        if len(apps) != len(categories):
            raise ValueError(
                f"{len(apps)} apps cannot be paired with {len(categories)} categories"
            )
        if not apps or len(set(apps)) != len(apps):
            raise ValueError("A mapping lists at least one app, and each app once")
        self.apps = tuple(apps)
        self._members: dict[str, list[str]] = {}
        for app, category in zip(apps, categories, strict=True):
            self._members.setdefault(category, []).append(app)
        self.categories = tuple(self._members)
        self.columns = tuple(duration_column(category) for category in self.categories)
        if len(set(self.columns)) != len(self.columns) or not all(
            map(str.isidentifier, self.columns)
        ):
            raise ValueError(
                f"Categories must give plain, distinct column names, not {self.columns}"
            )

    def has_category(self) -> Column:
        """Return whether ``app_name`` is in the mapping."""
        return col("app_name").isin(*self.apps)

    def category(self) -> Column:
        """Return the category for ``app_name``, or null if it is unmapped."""
        app = col("app_name")
        return coalesce(
            *[
                when(app.isin(apps), category)
                for category, apps in self._members.items()
            ]
        )

    def sums(self, seconds: Column) -> list[Column]:
        """Return one aggregate per category that sums ``seconds`` into its duration column."""
        app = col("app_name")
        return [
            F.sum(when(app.isin(apps), seconds).otherwise(0)).alias(
                duration_column(category)
            )
            for category, apps in self._members.items()
        ]

    def durations(self) -> Column:
        """Return the duration columns as an array of ``(seconds, category)`` structs."""
        return array(
            *[
                struct(col(column).alias("seconds"), lit(category).alias("category"))
                for category, column in zip(self.categories, self.columns, strict=True)
            ]
        )

    def most_watched(self) -> Column:
        """Return the category with the longest duration. Ties go to the last category alphabetically."""
        return array_max(self.durations())["category"]


# The service's apps and their viewing categories.
DEFAULT_MAPPING = AppMapping(
    apps=("CHANNEL", "KPLUS", "VOD", "FIMS", "BHD", "SPORT", "CHILD", "RELAX"),
    categories=("TV", "TV", "Movie", "Movie", "Movie", "Sport", "Child", "Relax"),
)
