"""Curation: noisy assay records -> one median pIC50 label per molecule.

A record is one measurement, identified by ``record_id`` (re-delivered
copies share it).  A record is *kept* when its structure resolves through
the lookup, its value text is a plain number, and its pIC50 lies in the
label range (ends included).  The filter comes before the median.  A
molecule's label is the exact median of its kept values (the mean of the
middle two for an even count).

Plan shape: the scan reads only the needed columns; parsing, the range
filter and the (broadcast) lookup join are narrow; kept records are spread
over all tasks by (molecule, value, record) to drop copies, so a molecule
holding a large share of all rows is shared out too; then they are counted
per (molecule, value), and a window over each molecule's distinct values
picks the middle order statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayflow.functions.numeric import ic50_to_pic50, is_missing_word, parse_number
from assayflow.operators.structures import resolve
from assayflow.sources.tables import require_columns

LABEL_LOW = 6.0
LABEL_HIGH = 10.0


def activity(df: DataFrame, value_col: str | None = None) -> DataFrame:
    """Add ``value``: the record's pIC50 as a double, NULL when missing.

    The column decides, never the row: with a ``pIC50`` column its parsed
    text is used; otherwise ``ic50_nM`` is parsed and converted with the
    1e-10 nM floor.  There is no per-row fallback between the two.  Raises
    ``ValueError`` when ``Smiles`` or both value columns are absent (names
    are case-sensitive).
    """
    require_columns(df, ["Smiles"], "measurements")
    if value_col is None:
        if "pIC50" in df.columns:
            value_col = "pIC50"
        elif "ic50_nM" in df.columns:
            value_col = "ic50_nM"
        else:
            raise ValueError(f"measurements need a 'pIC50' or 'ic50_nM' column; have {df.columns}")
    require_columns(df, [value_col], "measurements")
    parsed = parse_number(value_col)
    value = parsed if value_col == "pIC50" else ic50_to_pic50(parsed)
    return df.withColumn("value", value)


def in_label_range(c: Column | str = "value", low: float = LABEL_LOW, high: float = LABEL_HIGH) -> Column:
    """True when the value lies in [low, high]; NULL and NaN are outside."""
    x = F.col(c) if isinstance(c, str) else c
    return x.isNotNull() & ~F.isnan(x) & (x >= F.lit(low)) & (x <= F.lit(high))


def resolved_values(measurements: DataFrame, lookup: DataFrame, record_keys: tuple[str, ...] = ("record_id",),
                    low: float = LABEL_LOW, high: float = LABEL_HIGH) -> DataFrame:
    """Rows that pass curation, copies included: ``*record_keys, Smiles`` (canonical), ``scaffold``, ``value``.

    ``measurements`` must carry ``Smiles``, the ``record_keys`` and a
    ``value`` column (see :func:`activity`).  Everything here is narrow: the
    range filter and a (broadcast when small) lookup join.
    """
    valid = measurements.filter(in_label_range("value", low, high))
    resolved = resolve(valid.select(*record_keys, "Smiles", "value"), lookup, how="inner")
    return resolved.select(*record_keys, F.col("canonical").alias("Smiles"), "scaffold", "value")


def kept_measurements(measurements: DataFrame, lookup: DataFrame, record_keys: tuple[str, ...] = ("record_id",),
                      low: float = LABEL_LOW, high: float = LABEL_HIGH) -> DataFrame:
    """One row per kept record: ``*record_keys, Smiles`` (canonical), ``scaffold``, ``value``.

    Copies of a record are identical, so filtering before collapsing them
    gives the same result while shuffling fewer rows.
    """
    rows = resolved_values(measurements, lookup, record_keys, low, high)
    return (rows.groupBy(*record_keys)
            .agg(F.any_value("Smiles").alias("Smiles"), F.any_value("scaffold").alias("scaffold"),
                 F.any_value("value").alias("value")))


def median_labels(rows: DataFrame, key: str = "Smiles", value: str = "value", label: str = "pIC50",
                  record_keys: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Exact median of the values of distinct records per key: ``key, label``.

    The rows may hold copies of a record; each record counts once per value.
    """
    counts = rows.groupBy(key, value).agg(F.count_distinct(*record_keys).alias("_c"))
    return medians(counts, {label: "_c"}, key, value)


def medians(counts: DataFrame, labels: dict[str, str], key: str = "Smiles", value: str = "value") -> DataFrame:
    """Exact medians per key from a table of distinct values and their counts.

    ``labels`` maps each result column to the column that counts its values; a
    label is NULL where all its counts are zero.  A running count over each
    key's values, ordered, locates the two middle order statistics; their mean
    is the median (the single middle value for an odd count).
    """
    group = Window.partitionBy(key)
    so_far = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(key, value, *labels.values(),
                           *[F.sum(c).over(so_far).alias(f"_hi{c}") for c in labels.values()],
                           *[F.sum(c).over(group).alias(f"_n{c}") for c in labels.values()])

    def middle(c: str) -> Column:
        half = (F.col(f"_n{c}") - 1) / 2

        def at(rank: Column) -> Column:
            return F.max(F.when((F.col(f"_hi{c}") - F.col(c) <= rank) & (rank < F.col(f"_hi{c}")), F.col(value)))
        return (at(F.floor(half)) + at(F.ceil(half))) / 2
    return ranked.groupBy(key).agg(*[middle(c).alias(label) for label, c in labels.items()])


def curate(measurements: DataFrame, lookup: DataFrame, low: float = LABEL_LOW,
           high: float = LABEL_HIGH) -> DataFrame:
    """Raw measurements (``Smiles`` and ``pIC50`` or ``ic50_nM`` text) -> ``Smiles, pIC50``.

    ``lookup`` must be clean (see ``structures.clean_lookup``).  Output is
    unordered; sort at the sink.
    """
    with_value = activity(measurements)
    return median_labels(resolved_values(with_value, lookup, low=low, high=high))


REJECT_REASONS = ("missing_structure", "missing_value", "unresolved_structure", "out_of_range")


def rejection_reason(smiles: str = "Smiles", value: str = "value", canonical: str = "canonical",
                     low: float = LABEL_LOW, high: float = LABEL_HIGH) -> Column:
    """The first reason a record fails curation, or NULL when it is kept.

    In order: the structure is NULL or a missing-value word; the value is not
    a number; the structure does not resolve; the value is outside the range.
    """
    v = F.col(value)
    return (F.when(is_missing_word(smiles), F.lit("missing_structure"))
             .when(v.isNull() | F.isnan(v), F.lit("missing_value"))
             .when(F.col(canonical).isNull(), F.lit("unresolved_structure"))
             .when(~in_label_range(v, low, high), F.lit("out_of_range")))
