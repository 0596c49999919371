"""Curation jobs over the assay exports.

Each job takes ``(spark, tables_dir)``, reads the stored tables it needs from
``tables_dir`` and returns a lazy DataFrame.  Reference SQL for DuckDB sits
beside each job (``*_SQL`` constants over views named like the tables); the
tests run both and compare.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions.numeric import ic50_to_pic50, parse_number
from assayflow.operators.curate import (activity, curate, kept_measurements, median_labels,
                                        medians, rejection_reason, resolved_values)
from assayflow.operators.structures import clean_lookup, lookup_conflicts, resolve, unresolved_texts
from assayflow.session import checkpointed
from assayflow.sources.tables import read_table, require_columns

# Cut-off of the as-of rebuild and of the incremental merge.
DEFAULT_AS_OF = datetime(2025, 7, 1, tzinfo=timezone.utc)
DEFAULT_UPSERT_CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)


# ---------------------------------------------------------------- inputs

def load_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The structure lookup, one row per spelling, guarded against conflicts."""
    return clean_lookup(read_table(spark, tables_dir, "structure_lookup", ["raw", "canonical", "scaffold"]))


def log_measurements(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Log-form records with their parsed ``value``."""
    df = read_table(spark, tables_dir, "potency_log", ["record_id", "Smiles", "pIC50", *extra])
    return activity(df, "pIC50")


def nm_measurements(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Nanomolar records with their converted ``value``."""
    df = read_table(spark, tables_dir, "potency_nm", ["record_id", "Smiles", "ic50_nM", *extra])
    return activity(df, "ic50_nM")


# ---------------------------------------------------------------- jobs

def curated_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One median pIC50 label per canonical molecule of the log-form export."""
    m = read_table(spark, tables_dir, "potency_log", ["record_id", "Smiles", "pIC50"])
    return curate(m, load_lookup(spark, tables_dir))


def curated_ic50_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One median pIC50 label per canonical molecule of the nanomolar export."""
    m = read_table(spark, tables_dir, "potency_nm", ["record_id", "Smiles", "ic50_nM"])
    return curate(m, load_lookup(spark, tables_dir))


def combined_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing rows of both exports (copies included), keyed by ``source_table, record_id``."""
    log = log_measurements(spark, tables_dir).withColumn("source_table", F.lit("potency_log"))
    nm = nm_measurements(spark, tables_dir).withColumn("source_table", F.lit("potency_nm"))
    cols = ["source_table", "record_id", "Smiles", "value"]
    both = log.select(*cols).unionByName(nm.select(*cols))
    return resolved_values(both, load_lookup(spark, tables_dir), record_keys=("source_table", "record_id"))


def curated_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One median label per molecule over the kept values of both exports."""
    return median_labels(combined_values(spark, tables_dir), record_keys=("source_table", "record_id"))


def curated_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The curated table rebuilt from records loaded at or before ``as_of``.

    The load-time filter is pushed into the Parquet scan.
    """
    m = read_table(spark, tables_dir, "potency_log", ["record_id", "Smiles", "pIC50", "loaded_at"])
    m = m.filter(F.col("loaded_at") <= F.lit(as_of))
    return curate(m, load_lookup(spark, tables_dir))


def curation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row audit: rows read, records, kept measurements, molecules, families, label sum.

    One curated pass leaves the records per molecule and value, from which all
    but the raw counts follow; a second, narrow scan counts rows and records.
    """
    raw = read_table(spark, tables_dir, "potency_log", ["record_id", "Smiles", "pIC50"])
    rows = resolved_values(activity(raw, "pIC50"), load_lookup(spark, tables_dir))
    counts = checkpointed(rows.groupBy("Smiles", "scaffold", "value").agg(F.count_distinct("record_id").alias("c")))
    labels = medians(counts.groupBy("Smiles", "value").agg(F.sum("c").alias("c")), {"pIC50": "c"})
    # Three one-row tables side by side, each value in one of them.
    totals = (raw.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("record_id").alias("n_records"))
              .unionByName(counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n_kept"),
                                      F.count_distinct("scaffold").alias("n_families")), allowMissingColumns=True)
              .unionByName(labels.agg(F.count(F.lit(1)).alias("n_molecules"),
                                      F.coalesce(F.sum("pIC50"), F.lit(0.0)).alias("label_sum")), allowMissingColumns=True))
    return totals.agg(*[F.max(c).alias(c) for c in
                        ("n_rows", "n_records", "n_kept", "n_molecules", "n_families", "label_sum")])


def measurement_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate agreement per molecule: count, extremes, median and spread of kept values."""
    kept = kept_measurements(log_measurements(spark, tables_dir), load_lookup(spark, tables_dir))
    return (kept.groupBy("Smiles")
            .agg(F.count(F.lit(1)).alias("n_kept"), F.min("value").alias("min_pIC50"),
                 F.max("value").alias("max_pIC50"), F.median("value").alias("median_pIC50"),
                 F.stddev_pop("value").alias("sd_pIC50")))


def assay_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per assay: kept measurements and their mean and mean absolute deviation from the curated label.

    An assay whose values sit consistently above or below the consensus
    median of the same molecules is biased; such assays are candidates for
    exclusion or recalibration before training.  The label table (one row
    per molecule) is joined to the kept measurements, broadcast when small.
    """
    raw = read_table(spark, tables_dir, "potency_log", ["record_id", "Smiles", "pIC50", "assay_id"])
    rows = resolved_values(activity(raw, "pIC50"), load_lookup(spark, tables_dir),
                           record_keys=("record_id", "assay_id"))
    labels = median_labels(rows, record_keys=("record_id", "assay_id")).withColumnRenamed("pIC50", "_label")
    kept = rows.groupBy("record_id", "assay_id").agg(F.any_value("Smiles").alias("Smiles"),
                                                      F.any_value("value").alias("value"))
    dev = F.col("value") - F.col("_label")
    return (kept.join(labels, "Smiles")
            .groupBy("assay_id")
            .agg(F.count(F.lit(1)).alias("n_kept"), F.count_distinct("Smiles").alias("n_molecules"),
                 F.avg(dev).alias("mean_deviation"), F.avg(F.abs(dev)).alias("mean_abs_deviation")))


def unit_source_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Molecules curated from both exports, with both labels and their difference."""
    log = curated_labels(spark, tables_dir).withColumnRenamed("pIC50", "pIC50_log")
    nm = curated_ic50_labels(spark, tables_dir).withColumnRenamed("pIC50", "pIC50_nm")
    return (log.join(nm, "Smiles")
            .withColumn("diff", F.col("pIC50_log") - F.col("pIC50_nm")))


def candidate_known_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate rows whose molecule already has a curated label."""
    lookup = load_lookup(spark, tables_dir)
    cands = read_table(spark, tables_dir, "candidates", ["row_id", "ID", "Smiles"])
    resolved = resolve(cands, lookup, how="inner", keep_scaffold=False)
    labels = curated_labels(spark, tables_dir).withColumnRenamed("Smiles", "canonical")
    return (resolved.join(labels, "canonical")
            .select("row_id", "ID", F.col("canonical").alias("Smiles"), "pIC50"))


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log-form record that curation rejects, with the first reason it fails."""
    raw = read_table(spark, tables_dir, "potency_log", ["record_id", "Smiles", "pIC50"])
    return quarantine(raw, load_lookup(spark, tables_dir))


def quarantine(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rejected records of a log-form table: ``record_id, Smiles, pIC50, reason``; copies collapse last."""
    scored = resolve(activity(raw, "pIC50"), lookup, how="left", keep_scaffold=False)
    rejected = scored.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull())
    return (rejected.groupBy("record_id").agg(F.first(F.struct("Smiles", "pIC50", "reason")).alias("r"))
            .select("record_id", "r.Smiles", "r.pIC50", "r.reason"))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number every distinct potency text of both exports stands for, or NULL."""
    log = read_table(spark, tables_dir, "potency_log", ["pIC50"]).select(F.col("pIC50").alias("text"))
    nm = read_table(spark, tables_dir, "potency_nm", ["ic50_nM"]).select(F.col("ic50_nM").alias("text"))
    texts = log.unionByName(nm).filter(F.col("text").isNotNull()).distinct()
    return texts.select("text", parse_number("text").alias("value"))


def resolve_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pIC50 each record contributes, per table and record."""
    def per_record(df: DataFrame, table: str) -> DataFrame:
        return (df.groupBy("record_id").agg(F.any_value("value").alias("pIC50"))
                .select(F.lit(table).alias("source_table"), "record_id", "pIC50"))
    return (per_record(log_measurements(spark, tables_dir), "potency_log")
            .unionByName(per_record(nm_measurements(spark, tables_dir), "potency_nm")))


def ic50_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every nanomolar record converted to pIC50 with the 1e-10 nM floor."""
    nm = read_table(spark, tables_dir, "potency_nm", ["record_id", "ic50_nM"])
    records = nm.groupBy("record_id").agg(F.any_value("ic50_nM").alias("text"))
    value = parse_number("text")
    return records.select("record_id", value.alias("ic50_nM"), ic50_to_pic50(value).alias("pIC50"))


def typed_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-form export as a typed table, one row per record."""
    raw = read_table(spark, tables_dir, "potency_log",
                     ["record_id", "Smiles", "pIC50", "assay_id", "source", "measured_at", "loaded_at"])
    return type_measurements(raw)


def type_measurements(raw: DataFrame) -> DataFrame:
    """Collapse copies by ``record_id`` and parse ``pIC50``; structures stay as written."""
    require_columns(raw, ["record_id", "Smiles", "pIC50", "assay_id", "source", "measured_at", "loaded_at"])
    cols = ["Smiles", "pIC50", "assay_id", "source", "measured_at", "loaded_at"]
    one = raw.groupBy("record_id").agg(*[F.any_value(c).alias(c) for c in cols])
    return one.select("record_id", "Smiles", parse_number("pIC50").alias("pIC50"),
                      "assay_id", "source", "measured_at", "loaded_at")


def resolver_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct structure texts of measurements and candidates that the lookup cannot resolve."""
    texts = (read_table(spark, tables_dir, "potency_log", ["Smiles"])
             .unionByName(read_table(spark, tables_dir, "potency_nm", ["Smiles"]))
             .unionByName(read_table(spark, tables_dir, "candidates", ["Smiles"])))
    lookup = read_table(spark, tables_dir, "structure_lookup", ["raw"])
    return unresolved_texts(texts, lookup)


def validate_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings that map to more than one molecule or family (empty when valid)."""
    return lookup_conflicts(read_table(spark, tables_dir, "structure_lookup", ["raw", "canonical", "scaffold"]))


def standardize_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate row with its canonical key, NULL when unresolved."""
    cands = read_table(spark, tables_dir, "candidates", ["row_id", "ID", "Smiles"])
    resolved = resolve(cands, load_lookup(spark, tables_dir), how="left", keep_scaffold=False)
    return resolved.select("row_id", "ID", F.col("canonical").alias("Smiles"))


def read_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates exactly as stored: ``row_id, ID, Smiles``; fails without ``Smiles``."""
    return read_table(spark, tables_dir, "candidates", ["row_id", "ID", "Smiles"])


def labels_around(spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_UPSERT_CUTOFF) -> DataFrame:
    """``Smiles, pIC50_before, pIC50_after``: labels from the records loaded before ``cutoff``, and from all.

    One pass counts, per molecule and value, all records and those that had
    arrived before; a record loaded again later belongs to its first load.
    """
    m = read_table(spark, tables_dir, "potency_log", ["record_id", "Smiles", "pIC50", "loaded_at"])
    rows = resolved_values(activity(m, "pIC50"), load_lookup(spark, tables_dir), record_keys=("record_id", "loaded_at"))
    records = rows.groupBy("Smiles", "value", "record_id").agg(F.min("loaded_at").alias("loaded_at"))
    counts = records.groupBy("Smiles", "value").agg(
        F.count(F.when(F.col("loaded_at") < F.lit(cutoff), 1)).alias("before"), F.count(F.lit(1)).alias("after"))
    return medians(counts, {"pIC50_before": "before", "pIC50_after": "after"})


def curated_upsert(spark: SparkSession, tables_dir: str,
                   cutoff: datetime = DEFAULT_UPSERT_CUTOFF) -> DataFrame:
    """Labels that records loaded at or after ``cutoff`` insert or change."""
    return label_changes(labels_around(spark, tables_dir, cutoff))


def label_changes(labels: DataFrame) -> DataFrame:
    """The new and changed rows of :func:`labels_around`, with their ``change``."""
    change = F.when(F.col("pIC50_before").isNull(), F.lit("insert")).otherwise(F.lit("update"))
    return (labels.filter(~F.col("pIC50_before").eqNullSafe(F.col("pIC50_after")))
            .select("Smiles", "pIC50_before", "pIC50_after", change.alias("change")))


def merge_labels(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply :func:`label_changes` output to a stored curated table.

    Rows of changed molecules are replaced and new molecules appended; the
    merge is idempotent, so applying the same changes twice changes nothing.
    """
    upd = changes.select("Smiles", F.col("pIC50_after").alias("pIC50"))
    kept = stored.join(upd.select("Smiles"), "Smiles", "left_anti")
    return kept.unionByName(upd)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# pIC50 or IC50 text -> double, with the same accepted forms as parse_number.
def _sql_number(text: str) -> str:
    t = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) "
            f"WHEN regexp_full_match(lower({t}), '[+-]?(inf|infinity)') "
            f"THEN CASE WHEN starts_with({t}, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END")


def _sql_pic50_from_nm(x: str) -> str:
    return f"CASE WHEN {x} IS NOT NULL THEN 9 - log10(greatest({x}, 1e-10)) END"


LOOKUP_CTE = ("lk AS (SELECT raw, min(canonical) AS canonical, min(scaffold) AS scaffold "
              "FROM structure_lookup GROUP BY raw)")


def _sql_kept(table: str, value_col: str, where: str = "TRUE") -> str:
    value = _sql_number(value_col)
    if value_col == "ic50_nM":
        value = _sql_pic50_from_nm(value)
    return (f"SELECT r.record_id, l.canonical, l.scaffold, r.value FROM "
            f"(SELECT record_id, any_value(Smiles) AS Smiles, any_value({value}) AS value "
            f"FROM {table} WHERE {where} GROUP BY record_id) r JOIN lk l ON r.Smiles = l.raw "
            f"WHERE r.value >= 6 AND r.value <= 10")


CURATED_LABELS_SQL = (f"WITH {LOOKUP_CTE}, kept AS ({_sql_kept('potency_log', 'pIC50')}) "
                      "SELECT canonical AS Smiles, median(value) AS pIC50 FROM kept GROUP BY canonical")

CURATED_IC50_LABELS_SQL = (f"WITH {LOOKUP_CTE}, kept AS ({_sql_kept('potency_nm', 'ic50_nM')}) "
                           "SELECT canonical AS Smiles, median(value) AS pIC50 FROM kept GROUP BY canonical")

CURATED_ALL_SOURCES_SQL = (f"WITH {LOOKUP_CTE}, kept AS ({_sql_kept('potency_log', 'pIC50')} UNION ALL "
                           f"{_sql_kept('potency_nm', 'ic50_nM')}) "
                           "SELECT canonical AS Smiles, median(value) AS pIC50 FROM kept GROUP BY canonical")

CURATED_AS_OF_SQL = (f"WITH {LOOKUP_CTE}, kept AS ("
                     f"{_sql_kept('potency_log', 'pIC50', 'loaded_at <= TIMESTAMPTZ ' + chr(39) + '2025-07-01 00:00:00+00' + chr(39))}) "
                     "SELECT canonical AS Smiles, median(value) AS pIC50 FROM kept GROUP BY canonical")

CURATION_SUMMARY_SQL = (f"WITH {LOOKUP_CTE}, kept AS ({_sql_kept('potency_log', 'pIC50')}), "
                        "labels AS (SELECT canonical, median(value) AS pIC50 FROM kept GROUP BY canonical) "
                        "SELECT (SELECT count(*) FROM potency_log) AS n_rows, "
                        "(SELECT count(DISTINCT record_id) FROM potency_log) AS n_records, "
                        "(SELECT count(*) FROM kept) AS n_kept, (SELECT count(*) FROM labels) AS n_molecules, "
                        "(SELECT count(DISTINCT scaffold) FROM kept) AS n_families, "
                        "(SELECT coalesce(sum(pIC50), 0) FROM labels) AS label_sum")

MEASUREMENT_SPREAD_SQL = (f"WITH {LOOKUP_CTE}, kept AS ({_sql_kept('potency_log', 'pIC50')}) "
                          "SELECT canonical AS Smiles, count(*) AS n_kept, min(value) AS min_pIC50, "
                          "max(value) AS max_pIC50, median(value) AS median_pIC50, "
                          "stddev_pop(value) AS sd_pIC50 FROM kept GROUP BY canonical")

ASSAY_BIAS_SQL = (f"WITH {LOOKUP_CTE}, r AS (SELECT record_id, any_value(Smiles) AS Smiles, "
                  f"any_value(assay_id) AS assay_id, any_value({_sql_number('pIC50')}) AS value "
                  "FROM potency_log GROUP BY record_id), "
                  "k AS (SELECT r.assay_id, l.canonical, r.value FROM r JOIN lk l ON r.Smiles = l.raw "
                  "WHERE r.value >= 6 AND r.value <= 10), "
                  "m AS (SELECT canonical, median(value) AS label FROM k GROUP BY canonical) "
                  "SELECT assay_id, count(*) AS n_kept, count(DISTINCT k.canonical) AS n_molecules, "
                  "avg(value - label) AS mean_deviation, avg(abs(value - label)) AS mean_abs_deviation "
                  "FROM k JOIN m ON m.canonical = k.canonical GROUP BY assay_id")

UNIT_SOURCE_AGREEMENT_SQL = (f"WITH {LOOKUP_CTE}, a AS (SELECT canonical AS Smiles, median(value) AS v "
                             f"FROM ({_sql_kept('potency_log', 'pIC50')}) GROUP BY canonical), "
                             f"b AS (SELECT canonical AS Smiles, median(value) AS v "
                             f"FROM ({_sql_kept('potency_nm', 'ic50_nM')}) GROUP BY canonical) "
                             "SELECT a.Smiles, a.v AS pIC50_log, b.v AS pIC50_nm, a.v - b.v AS diff "
                             "FROM a JOIN b ON a.Smiles = b.Smiles")

CANDIDATE_KNOWN_LABELS_SQL = (f"WITH {LOOKUP_CTE}, labels AS (SELECT canonical, median(value) AS pIC50 "
                              f"FROM ({_sql_kept('potency_log', 'pIC50')}) GROUP BY canonical) "
                              "SELECT c.row_id, c.ID, l.canonical AS Smiles, lb.pIC50 FROM candidates c "
                              "JOIN lk l ON c.Smiles = l.raw JOIN labels lb ON lb.canonical = l.canonical")

MISSING_WORDS_SQL = ("('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', "
                     "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')")

QUARANTINE_SQL = (f"WITH {LOOKUP_CTE}, r AS (SELECT record_id, any_value(Smiles) AS Smiles, "
                  "any_value(pIC50) AS pIC50 FROM potency_log GROUP BY record_id), "
                  f"v AS (SELECT r.*, {_sql_number('r.pIC50')} AS value, l.canonical FROM r "
                  "LEFT JOIN lk l ON r.Smiles = l.raw), "
                  f"q AS (SELECT record_id, Smiles, pIC50, CASE WHEN Smiles IS NULL OR Smiles IN {MISSING_WORDS_SQL} "
                  "THEN 'missing_structure' WHEN value IS NULL THEN 'missing_value' "
                  "WHEN canonical IS NULL THEN 'unresolved_structure' "
                  "WHEN NOT (value >= 6 AND value <= 10) THEN 'out_of_range' END AS reason FROM v) "
                  "SELECT * FROM q WHERE reason IS NOT NULL")

COERCE_NUMERIC_SQL = (f"SELECT text, {_sql_number('text')} AS value FROM (SELECT DISTINCT text FROM "
                      "(SELECT pIC50 AS text FROM potency_log UNION ALL SELECT ic50_nM FROM potency_nm) "
                      "WHERE text IS NOT NULL)")

RESOLVE_ACTIVITY_SQL = (f"SELECT 'potency_log' AS source_table, record_id, any_value({_sql_number('pIC50')}) AS pIC50 "
                        "FROM potency_log GROUP BY record_id UNION ALL "
                        f"SELECT 'potency_nm', record_id, any_value({_sql_pic50_from_nm(_sql_number('ic50_nM'))}) "
                        "FROM potency_nm GROUP BY record_id")

IC50_CONVERSIONS_SQL = (f"SELECT record_id, x AS ic50_nM, {_sql_pic50_from_nm('x')} AS pIC50 FROM "
                        f"(SELECT record_id, any_value({_sql_number('ic50_nM')}) AS x FROM potency_nm GROUP BY record_id)")

TYPED_MEASUREMENTS_SQL = (f"SELECT record_id, any_value(Smiles) AS Smiles, any_value({_sql_number('pIC50')}) AS pIC50, "
                          "any_value(assay_id) AS assay_id, any_value(source) AS source, "
                          "any_value(measured_at) AS measured_at, any_value(loaded_at) AS loaded_at "
                          "FROM potency_log GROUP BY record_id")

RESOLVER_WORKLIST_SQL = ("SELECT Smiles AS raw, count(*) AS n_rows FROM (SELECT Smiles FROM potency_log "
                         "UNION ALL SELECT Smiles FROM potency_nm UNION ALL SELECT Smiles FROM candidates) t "
                         "WHERE Smiles IS NOT NULL AND Smiles NOT IN (SELECT raw FROM structure_lookup "
                         "WHERE raw IS NOT NULL) GROUP BY Smiles")

LOOKUP_CONFLICTS_SQL = ("SELECT raw, count(DISTINCT canonical) AS n_canonical, count(DISTINCT scaffold) AS n_scaffold "
                        "FROM structure_lookup GROUP BY raw "
                        "HAVING count(DISTINCT canonical) > 1 OR count(DISTINCT scaffold) > 1")

STANDARDIZED_CANDIDATES_SQL = (f"WITH {LOOKUP_CTE} SELECT c.row_id, c.ID, l.canonical AS Smiles "
                               "FROM candidates c LEFT JOIN lk l ON c.Smiles = l.raw")

CANDIDATES_SQL = "SELECT row_id, ID, Smiles FROM candidates"

LABEL_CHANGES_SQL = (f"WITH {LOOKUP_CTE}, "
                     "b AS (SELECT canonical AS Smiles, median(value) AS v FROM "
                     f"({_sql_kept('potency_log', 'pIC50', 'loaded_at < TIMESTAMPTZ ' + chr(39) + '2026-01-01 00:00:00+00' + chr(39))}) "
                     "GROUP BY canonical), "
                     f"a AS (SELECT canonical AS Smiles, median(value) AS v FROM ({_sql_kept('potency_log', 'pIC50')}) "
                     "GROUP BY canonical) "
                     "SELECT a.Smiles, b.v AS pIC50_before, a.v AS pIC50_after, "
                     "CASE WHEN b.v IS NULL THEN 'insert' ELSE 'update' END AS change "
                     "FROM a LEFT JOIN b ON a.Smiles = b.Smiles WHERE b.v IS NULL OR b.v <> a.v")
