"""Structure resolution through a lookup table.

No chemistry toolkit runs inside these jobs.  A *structure lookup* maps
every known spelling of a molecule (``raw``) to one chosen spelling
(``canonical``) and its chemical family (``scaffold``, the empty string for a
ring-free molecule).  A spelling that is absent from the lookup is not a
valid structure.  The lookup can be produced by any toolkit, for example from
the :func:`unresolved_texts` work list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Family assigned to a molecule that has no lookup entry for its canonical
# spelling, so that such molecules still form a group of their own.
NO_SCAFFOLD = "NONE"


def lookup_conflicts(lookup: DataFrame) -> DataFrame:
    """Spellings mapped to more than one molecule or family.

    One row per ``raw`` with more than one distinct ``canonical`` or
    ``scaffold``: ``raw, n_canonical, n_scaffold``.  Repeated identical rows
    are fine.  An empty result means the lookup can be joined safely.
    """
    return (lookup.groupBy("raw")
            .agg(F.count_distinct("canonical").alias("n_canonical"),
                 F.count_distinct("scaffold").alias("n_scaffold"))
            .filter((F.col("n_canonical") > 1) | (F.col("n_scaffold") > 1)))


def clean_lookup(lookup: DataFrame, validate: bool = True) -> DataFrame:
    """One row per ``raw``: ``raw, canonical, scaffold``.

    Repeated rows collapse.  With ``validate`` the plan itself fails (through
    ``raise_error``, without a separate job) when a spelling maps to two
    molecules or two families, since joining such a lookup would multiply
    rows.
    """
    agg = (lookup.filter(F.col("raw").isNotNull())
           .groupBy("raw")
           .agg(F.min("canonical").alias("canonical"), F.max("canonical").alias("_canonical_hi"),
                F.min("scaffold").alias("scaffold"), F.max("scaffold").alias("_scaffold_hi")))
    if not validate:
        return agg.select("raw", "canonical", "scaffold")
    conflict = ((F.col("canonical") != F.col("_canonical_hi"))
                | (F.col("scaffold") != F.col("_scaffold_hi")))

    def guarded(name: str):
        # Both columns carry the check, as a job may read only one of them.
        failure = F.raise_error(F.concat(
            F.lit("structure lookup maps one spelling to several molecules or families: "), F.col("raw")))
        return F.when(conflict, failure).otherwise(F.col(name)).cast("string").alias(name)
    return agg.select("raw", guarded("canonical"), guarded("scaffold"))


def resolve(df: DataFrame, lookup: DataFrame, smiles_col: str = "Smiles",
            how: str = "inner", keep_scaffold: bool = True) -> DataFrame:
    """Attach ``canonical`` (and ``scaffold``) to each row whose text is a known spelling.

    Matching is exact: case, spaces and invisible characters count.  ``how``
    is ``'inner'`` to drop unresolved rows or ``'left'`` to keep them with
    NULLs.  ``lookup`` must already be clean (see :func:`clean_lookup`).
    Spark broadcasts a small lookup; otherwise the join shuffles and adaptive
    execution splits hot spellings.
    """
    cols = ["raw", "canonical"] + (["scaffold"] if keep_scaffold else [])
    small = lookup.select(*cols)
    joined = df.join(small, df[smiles_col] == small["raw"], how)
    return joined.drop("raw")


def scaffold_of(canonical_keys: DataFrame, lookup: DataFrame, key: str = "Smiles") -> DataFrame:
    """Add ``scaffold``: the family of the lookup row whose raw equals the key, else ``'NONE'``.

    The empty scaffold of a ring-free molecule is kept as the empty string;
    it is a family of its own, never NULL and never ``'NONE'``.
    """
    fam = lookup.select(F.col("raw").alias("_fam_raw"),
                                           F.col("scaffold").alias("_fam_scaffold"))
    joined = canonical_keys.join(fam, canonical_keys[key] == fam["_fam_raw"], "left")
    return (joined.withColumn("scaffold", F.coalesce(F.col("_fam_scaffold"), F.lit(NO_SCAFFOLD)))
            .drop("_fam_raw", "_fam_scaffold"))


def unresolved_texts(texts: DataFrame, lookup: DataFrame, col: str = "Smiles") -> DataFrame:
    """Distinct non-null texts that the lookup cannot resolve, with row counts.

    ``texts`` holds one row per occurrence (copies included).  Counting runs
    as a partial aggregate before the shuffle, so a hot text costs one row
    per map task, and the anti join only sees distinct texts.
    """
    counts = (texts.filter(F.col(col).isNotNull())
              .groupBy(F.col(col).alias("raw")).agg(F.count(F.lit(1)).alias("n_rows")))
    known = lookup.select(F.col("raw").alias("_known")).distinct()
    return counts.join(known, counts["raw"] == known["_known"], "left_anti")

