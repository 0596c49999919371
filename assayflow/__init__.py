"""assayflow: potency-prediction data work as Spark jobs.

The package turns noisy assay exports of molecules (SMILES text with a pIC50
or nanomolar IC50 value) into curated labels, family-grouped folds, encoded
token sequences, per-fold models, evaluation reports and ensemble
submissions.  Every step is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans the work and the same code runs on a
laptop and on a cluster.

Layout:

* ``functions``  column expressions: number parsing, unit conversion,
  tokenising, metric aggregates.
* ``sources``    table readers and writers with column checks.
* ``operators``  table-level building blocks: curation, structure lookup,
  bins, folds, epochs, ensembles, encoding, models.
* ``plans``      the jobs themselves, one function per report or job, each
  taking ``(spark, tables_dir)``.
* ``streaming``  the incremental versions of curation, quarantine, epoch
  scoring, best-epoch tracking and submission building.
"""

__all__ = ["session"]
