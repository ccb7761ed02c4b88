"""Comparison of submission runs: joins on the pair id text, conflicts and checks.

Summaries never materialize the joined rows: each side is first reduced to
counts per (id_pair, label), and matched and agreeing row counts are sums of
count products over the much smaller joined count tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specklepair.functions.ids import format_pair_id, pair_id_parts, resolve_id


def parse_pair_id(preds: DataFrame) -> DataFrame:
    """Per row: the two ids of ``id_pair`` and ``ok``; not exactly two parts gives nulls."""
    parts = pair_id_parts(F.col("id_pair"))
    ok = F.size(parts) == 2
    return preds.select("run_id", "line_no",
                        F.when(ok, F.get(parts, 0)).alias("id_1"),
                        F.when(ok, F.get(parts, 1)).alias("id_2"),
                        ok.alias("ok"))


def parse_pair_id_strict(preds: DataFrame) -> DataFrame:
    """As ``parse_pair_id`` but a value without exactly two ids stops the job."""
    parts = pair_id_parts(F.col("id_pair"))
    checked = F.when(F.size(parts) == 2, parts).otherwise(
        F.raise_error(F.concat(F.lit("malformed pair id: "), F.col("id_pair"))))
    return preds.select("run_id", "line_no", F.get(checked, 0).alias("id_1"),
                        F.get(checked, 1).alias("id_2"))


PARSE_PAIR_ID_SQL = """
WITH p AS (
  SELECT run_id, line_no,
         list_transform(string_split(regexp_replace(id_pair, '[()''"]', '', 'g'), ','),
                        lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS parts
  FROM prediction_sets)
SELECT run_id, line_no,
       CASE WHEN len(parts) = 2 THEN parts[1] END AS id_1,
       CASE WHEN len(parts) = 2 THEN parts[2] END AS id_2,
       len(parts) = 2 AS ok
FROM p
"""


def run_rows(preds: DataFrame, run_id: str) -> DataFrame:
    return preds.where(F.col("run_id") == run_id).select("id_pair", "line_no", "label")


def join_predictions(preds: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Inner join of two runs on the exact pair id text; repeats multiply."""
    a = run_rows(preds, run_a).select("id_pair", F.col("line_no").alias("line_no_A"),
                                      F.col("label").alias("label_A"))
    b = run_rows(preds, run_b).select("id_pair", F.col("line_no").alias("line_no_B"),
                                      F.col("label").alias("label_B"))
    return a.join(b, "id_pair").select("id_pair", "line_no_A", "label_A", "line_no_B", "label_B")


JOIN_PREDICTIONS_SQL = """
SELECT a.id_pair, a.line_no AS line_no_A, a.label AS label_A,
       b.line_no AS line_no_B, b.label AS label_B
FROM prediction_sets a JOIN prediction_sets b ON a.id_pair = b.id_pair
WHERE a.run_id = 'forest_baseline' AND b.run_id = 'hybrid_vote'
"""


def disagree():
    """Labels differ, or either is missing."""
    return F.coalesce(F.col("label_A") != F.col("label_B"), F.lit(True))


def filter_conflicts(joined: DataFrame) -> DataFrame:
    return joined.where(disagree())


FILTER_CONFLICTS_SQL = JOIN_PREDICTIONS_SQL.replace(
    "WHERE a.run_id", "WHERE coalesce(a.label <> b.label, true) AND a.run_id")


def _label_counts(preds: DataFrame) -> DataFrame:
    """Rows per (run, id_pair, label): the pre-aggregate every summary starts from."""
    return preds.groupBy("run_id", "id_pair", "label").agg(F.count(F.lit(1)).alias("n"))


def _matched_conflicts(ca: DataFrame, cb: DataFrame) -> DataFrame:
    """Sum over shared pair ids of count products: matched and conflicting rows."""
    j = (ca.select(F.col("run_id").alias("run_a"), "id_pair", F.col("label").alias("label_A"),
                   F.col("n").alias("n_a"))
         .join(cb.select(F.col("run_id").alias("run_b"), "id_pair",
                         F.col("label").alias("label_B"), F.col("n").alias("n_b")), "id_pair"))
    prod = F.col("n_a") * F.col("n_b")
    return j, prod


def disagreement_summary(preds: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """matched, conflicts, percent (null when nothing matched) and identical."""
    counts = _label_counts(preds.where(F.col("run_id").isin(run_a, run_b)))
    j, prod = _matched_conflicts(counts.where(F.col("run_id") == run_a),
                                 counts.where(F.col("run_id") == run_b))
    agg = j.agg(F.coalesce(F.sum(prod), F.lit(0)).cast("long").alias("matched"),
                F.coalesce(F.sum(F.when(disagree(), prod)), F.lit(0)).cast("long")
                .alias("conflicts"))
    return agg.select("matched", "conflicts",
                      F.when(F.col("matched") > 0,
                             F.col("conflicts") * 100.0 / F.col("matched")).alias("percent"),
                      (F.col("conflicts") == 0).alias("identical"))


def _summary_sql(run_a: str, run_b: str) -> str:
    return f"""
WITH j AS (
  SELECT a.label AS la, b.label AS lb
  FROM prediction_sets a JOIN prediction_sets b ON a.id_pair = b.id_pair
  WHERE a.run_id = '{run_a}' AND b.run_id = '{run_b}')
SELECT count(*) AS matched, count(*) FILTER (WHERE coalesce(la <> lb, true)) AS conflicts,
       100.0 * count(*) FILTER (WHERE coalesce(la <> lb, true)) / nullif(count(*), 0) AS percent,
       count(*) FILTER (WHERE coalesce(la <> lb, true)) = 0 AS identical
FROM j
"""


DISAGREEMENT_SUMMARY_SQL = _summary_sql("forest_baseline", "hybrid_vote")
COMPARE_PREDICTIONS_SQL = _summary_sql("forest_baseline", "siamese_tta_128")


def run_agreement_matrix(preds: DataFrame) -> DataFrame:
    """Every pair of runs (run_a < run_b): matched rows, conflicts, agreement share."""
    counts = _label_counts(preds)
    j, prod = _matched_conflicts(counts, counts)
    j = j.where(F.col("run_a") < F.col("run_b"))
    agg = j.groupBy("run_a", "run_b").agg(
        F.sum(prod).cast("long").alias("matched"),
        F.coalesce(F.sum(F.when(disagree(), prod)), F.lit(0)).cast("long").alias("conflicts"))
    # Runs are submission files, a handful: their pairs are listed on the driver.
    runs = sorted(r["run_id"] for r in preds.select("run_id").distinct().collect())
    grid = preds.sparkSession.createDataFrame(
        [(a, b) for i, a in enumerate(runs) for b in runs[i + 1:]], "run_a string, run_b string")
    return (grid.join(agg, ["run_a", "run_b"], "left")
            .select("run_a", "run_b", F.coalesce("matched", F.lit(0)).alias("matched"),
                    F.coalesce("conflicts", F.lit(0)).alias("conflicts"))
            .withColumn("agreement", F.when(F.col("matched") > 0,
                                            1.0 - F.col("conflicts") / F.col("matched"))))


RUN_AGREEMENT_MATRIX_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM prediction_sets),
grid AS (SELECT a.run_id AS run_a, b.run_id AS run_b FROM runs a JOIN runs b ON a.run_id < b.run_id),
j AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, a.label AS la, b.label AS lb
  FROM prediction_sets a JOIN prediction_sets b ON a.id_pair = b.id_pair AND a.run_id < b.run_id),
agg AS (
  SELECT run_a, run_b, count(*) AS matched,
         count(*) FILTER (WHERE coalesce(la <> lb, true)) AS conflicts
  FROM j GROUP BY run_a, run_b)
SELECT g.run_a, g.run_b, coalesce(matched, 0) AS matched, coalesce(conflicts, 0) AS conflicts,
       1 - coalesce(conflicts, 0) / nullif(coalesce(matched, 0), 0) AS agreement
FROM grid g LEFT JOIN agg USING (run_a, run_b)
"""


def majority_vote(preds: DataFrame) -> DataFrame:
    """One label per parsed pair: majority of runs, each run's first line counting once."""
    parts = pair_id_parts(F.col("id_pair"))
    rows = (preds.where((F.size(parts) == 2) & F.col("label").isin(0, 1))
                 .select("run_id", "line_no", "label", F.get(parts, 0).alias("id_1"),
                         F.get(parts, 1).alias("id_2")))
    per_run = rows.groupBy("run_id", "id_1", "id_2").agg(
        F.min_by("label", "line_no").alias("label"))
    return (per_run.groupBy("id_1", "id_2").agg(
                F.count(F.lit(1)).cast("int").alias("votes"),
                F.sum("label").cast("int").alias("positives"))
            .withColumn("label", (F.col("positives") * 2 > F.col("votes")).cast("int")))


MAJORITY_VOTE_SQL = """
WITH p AS (
  SELECT run_id, line_no, label,
         list_transform(string_split(regexp_replace(id_pair, '[()''"]', '', 'g'), ','),
                        lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS parts
  FROM prediction_sets),
r AS (
  SELECT run_id, parts[1] AS id_1, parts[2] AS id_2, arg_min(label, line_no) AS label
  FROM p WHERE len(parts) = 2 AND label IN (0, 1) GROUP BY run_id, id_1, id_2)
SELECT id_1, id_2, count(*)::INT AS votes, sum(label)::INT AS positives,
       (sum(label) * 2 > count(*))::INT AS label
FROM r GROUP BY id_1, id_2
"""


def submission_check(preds: DataFrame, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per run: rows, malformed, bad labels, missing, extra and repeated rows, valid.

    Returns (report, quarantine): the quarantine holds rows whose pair id does
    not parse into two ids. Expected ids are the test rows' '(id1,id2)' texts,
    with their multiplicity.
    """
    parts = pair_id_parts(F.col("id_pair"))
    expected = (manifest.where(F.col("split") == "test")
                .select(format_pair_id(F.col("id_noise_1"), F.col("id_noise_2")).alias("id_pair"))
                .groupBy("id_pair").agg(F.count(F.lit(1)).alias("expected")))
    per_text = (preds.groupBy("run_id", "id_pair").agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(F.size(parts) != 2).alias("malformed"),
        F.count_if(F.col("label").isNull() | ~F.col("label").isin(0, 1)).alias("bad_label")))
    per_text = per_text.join(expected, "id_pair", "left")
    e = F.coalesce(F.col("expected"), F.lit(0))
    report = per_text.groupBy("run_id").agg(
        F.sum("c").alias("rows"), F.sum("malformed").alias("malformed"),
        F.sum("bad_label").alias("bad_label"),
        F.sum(F.when(e == 0, F.col("c")).otherwise(0)).alias("extra"),
        F.sum(F.greatest(F.col("c") - F.greatest(e, F.lit(1)), F.lit(0))).alias("repeated"),
        F.sum(F.when(e > 0, e).otherwise(0)).alias("_covered"))
    total_expected = expected.agg(F.sum("expected")).first()[0] or 0
    report = report.withColumn("missing", F.lit(total_expected) - F.col("_covered"))
    cols = ["rows", "malformed", "bad_label", "missing", "extra", "repeated"]
    report = report.select("run_id", *[F.col(c).cast("long").alias(c) for c in cols])
    report = report.withColumn("valid", sum(F.col(c) for c in cols[1:]) == 0)
    quarantine = preds.where(F.size(parts) != 2)
    return report, quarantine


SUBMISSION_CHECK_SQL = """
WITH e AS (
  SELECT '(' || id_noise_1 || ',' || id_noise_2 || ')' AS id_pair, count(*) AS expected
  FROM pair_manifest WHERE split = 'test' GROUP BY 1),
p AS (
  SELECT run_id, id_pair, label,
         len(string_split(regexp_replace(id_pair, '[()''"]', '', 'g'), ',')) AS nparts
  FROM prediction_sets),
t AS (
  SELECT run_id, id_pair, count(*) AS c, count(*) FILTER (WHERE nparts <> 2) AS malformed,
         count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) AS bad_label
  FROM p GROUP BY run_id, id_pair),
r AS (
  SELECT t.run_id, sum(c) AS rows, sum(malformed) AS malformed, sum(bad_label) AS bad_label,
         sum(CASE WHEN coalesce(e.expected, 0) = 0 THEN c ELSE 0 END) AS extra,
         sum(greatest(c - greatest(coalesce(e.expected, 0), 1), 0)) AS repeated,
         sum(coalesce(e.expected, 0)) AS covered
  FROM t LEFT JOIN e USING (id_pair) GROUP BY t.run_id)
SELECT run_id, rows, malformed, bad_label, (SELECT sum(expected) FROM e) - covered AS missing,
       extra, repeated,
       malformed + bad_label + ((SELECT sum(expected) FROM e) - covered) + extra + repeated = 0
         AS valid
FROM r
"""


def inspect_conflicts(preds: DataFrame, image_moments, images: DataFrame, run_a: str,
                      run_b: str, n: int = 20) -> DataFrame:
    """First ``n`` conflicts (by line_no_A, line_no_B) whose images both load, with
    each image's mean and std.

    Moments are computed only for images that conflicts name (a semi-join
    before the pixel work); the first ``n`` come from a distributed top-n.
    """
    conflicts = filter_conflicts(join_predictions(preds, run_a, run_b))
    parts = pair_id_parts(F.col("id_pair"))
    parsed = (conflicts.where(F.size(parts) == 2)
              .withColumn("image_id_1", resolve_id(F.get(parts, 0)))
              .withColumn("image_id_2", resolve_id(F.get(parts, 1))))
    named = (parsed.select(F.explode(F.array("image_id_1", "image_id_2")).alias("image_id"))
             .distinct())
    ok = images.where(F.col("error").isNull()).join(named, "image_id", "left_semi")
    mom = image_moments(ok).select("image_id", "mean", "std")
    out = parsed
    for s in (1, 2):
        out = out.join(mom.select(F.col("image_id").alias(f"image_id_{s}"),
                                  F.col("mean").alias(f"mean_{s}"),
                                  F.col("std").alias(f"std_{s}")), f"image_id_{s}")
    return (out.select("line_no_A", "line_no_B", "id_pair", "label_A", "label_B",
                       "mean_1", "std_1", "mean_2", "std_2")
               .orderBy("line_no_A", "line_no_B").limit(n))
