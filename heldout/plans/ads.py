"""TV ad-shot jobs: LIBSVM parsing, dense division, chi-square selection, scaling, k-means and mixtures.

Rows stay sparse until the 30 selected features are picked: scaling is
element-wise and commutes with selection, so only the selected columns are
ever made dense (except in ``ad_vector_divide``, whose output is the dense
vector itself).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.functions.numeric import is_decimal
from heldout.functions.vectors import sparse_map, sparse_pick, sparse_to_dense
from heldout.operators.chisq import chi_square_statistics, top_features
from heldout.operators.scale import sample_stds
from heldout.session import RunFolder
from heldout.sources.libsvm import parse_libsvm
from heldout.sources.tables import AD_WIDTH, read_table

# Number of features kept by chi-square, the divisor applied after scaling, and cluster counts.
SELECTED = 30
DIVISOR = 16.0
CLUSTERS = 10


def parsed_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    shots = read_table(spark, data_dir, "ad_shots").select("shot_id", "libsvm")
    return shots.select("shot_id", "libsvm", parse_libsvm(F.col("libsvm"), AD_WIDTH).alias("p")).select(
        "shot_id", "libsvm", "p.valid", "p.label", "p.indices", "p.values")


def valid_shots(spark: SparkSession, data_dir: str, run: RunFolder | None = None) -> DataFrame:
    """Valid shots (shot_id, label, indices, values); invalid lines go to the quarantine when ``run`` is given."""
    p = parsed_shots(spark, data_dir)
    if run is not None:
        run.quarantine(p.where(~F.col("valid")).select("shot_id", "libsvm"))
    return p.where(F.col("valid")).select("shot_id", "label", "indices", "values")


def ad_libsvm_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shot's LIBSVM line parsed: validity flag, label, 0-based indices and values (width 4125)."""
    run = RunFolder(spark, "ad_libsvm_parse")
    p = parsed_shots(spark, data_dir)
    run.quarantine(p.where(~F.col("valid")).select("shot_id", "libsvm"))
    return p.select("shot_id", "valid", "label", "indices", "values")


def ad_break_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every commercial break of each channel: unbroken runs of commercials in order of time.

    A break's number is how many programme shots precede it on its channel.
    Shots are counted within each hour and hours are added up, so that no task
    holds a whole channel.
    """
    label = F.substring_index("libsvm", " ", 1)
    shots = read_table(spark, data_dir, "ad_shots").where(is_decimal(label)).select(
        "shot_id", "channel_id", "aired_at", F.floor(F.unix_timestamp("aired_at") / 3600).alias("hour"),
        (label.cast("double") > 0).alias("commercial"))
    hours = shots.groupBy("channel_id", "hour").agg(F.count_if(~F.col("commercial")).alias("programmes"))
    earlier = Window.partitionBy("channel_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # a row an hour
    hours = hours.select("channel_id", "hour", F.coalesce(F.sum("programmes").over(earlier), F.lit(0)).alias("before"))
    so_far = F.count_if(~F.col("commercial")).over(Window.partitionBy("channel_id", "hour").orderBy("aired_at", "shot_id")
                                                   .rowsBetween(Window.unboundedPreceding, 0))
    breaks = (shots.withColumn("so_far", so_far).where("commercial").join(hours, ["channel_id", "hour"])
              .groupBy("channel_id", (F.col("before") + F.col("so_far")).alias("break")).agg(
                  F.min(F.struct("aired_at", "shot_id")).alias("first"), F.max("aired_at").alias("last_shot_at"), F.count("*").alias("n_shots")))
    names = read_table(spark, data_dir, "channels").select("channel_id", "channel_name")
    return breaks.join(names, "channel_id", "left").select(
        F.col("first.shot_id").alias("first_shot_id"), "channel_id", "channel_name", F.col("first.aired_at").alias("started_at"),
        "last_shot_at", "n_shots")


def ad_vector_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid shot as a dense 4125-value vector divided by 16, without rounding."""
    v = valid_shots(spark, data_dir)
    return v.select("shot_id", "label", sparse_to_dense(F.col("indices"), F.col("values"), AD_WIDTH, DIVISOR).alias("dense"))


def chisq_ranking(spark: SparkSession, data_dir: str, k: int = SELECTED, shots: DataFrame | None = None) -> DataFrame:
    """Top-k features of valid shots by chi-square statistic on raw values."""
    shots = shots if shots is not None else valid_shots(spark, data_dir)
    stats = chi_square_statistics(spark, shots, "indices", "values", "label", AD_WIDTH)
    return top_features(stats, k)


def ad_chisq_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 features most associated with the commercial label (statistic descending, then index)."""
    shots = RunFolder(spark, "ad_chisq_select").table(valid_shots(spark, data_dir), "shots")  # parsed once
    return chisq_ranking(spark, data_dir, shots=shots)


def selected_indices(spark: SparkSession, data_dir: str, k: int = SELECTED, shots: DataFrame | None = None) -> list[int]:
    """0-based indices of the selected features, ascending (k values on the driver)."""
    ranking = chisq_ranking(spark, data_dir, k, shots)
    return sorted(int(r[0]) - 1 for r in ranking.select("feature_index").collect())


def scaled_selected(spark: SparkSession, data_dir: str, run: RunFolder | None = None) -> DataFrame:
    """(shot_id, label, selected): the 30 chosen features divided by their std over valid rows, then by 16.

    The valid shots are parsed once and stored for the selection and scaling
    passes, and so are their 30 chosen features.
    """
    folder = run or RunFolder(spark, "ad_features")
    shots = folder.table(valid_shots(spark, data_dir, run), "shots")
    picks = selected_indices(spark, data_dir, shots=shots)
    cols = sparse_pick(F.col("_m"), picks)
    chosen = folder.table(shots.withColumn("_m", sparse_map(F.col("indices"), F.col("values"))).select(
        "shot_id", "label", *[c.alias(f"s{j}") for j, c in enumerate(cols)]), "chosen")
    stds = sample_stds(chosen, [F.col(f"s{j}") for j in range(len(picks))])
    scaled = [F.lit(0.0) if s == 0 else F.col(f"s{j}") / F.lit(s) / F.lit(DIVISOR) for j, s in enumerate(stds)]
    return chosen.select("shot_id", "label", F.array(*scaled).alias("selected"))


def ad_scale_divide_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid shots with the 30 chi-square features (ascending index), scaled by std and divided by 16."""
    return scaled_selected(spark, data_dir)


def fixed_centres(df: DataFrame, k: int = CLUSTERS) -> np.ndarray:
    """The vectors of the k rows with the smallest shot_id (a distributed top-k), as a k x d array."""
    rows = df.orderBy("shot_id").limit(k).select("selected").collect()
    return np.array([r[0] for r in rows], dtype=float)


def nearest_centre(vec: str, centres: np.ndarray):
    """(cluster, squared distance) of the nearest centre; ties go to the smaller index."""
    dists = []
    for c in centres:
        lit = F.array(*[F.lit(float(x)) for x in c])
        dists.append(F.aggregate(F.zip_with(F.col(vec), lit, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                                 lambda acc, x: acc + x))
    best = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(i).alias("c")) for i, d in enumerate(dists)]))
    return best.getField("c"), best.getField("d")


def ad_kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid shot's nearest of ten fixed centres (the first ten valid shots by shot_id)."""
    rows = scaled_selected(spark, data_dir)
    centres = fixed_centres(rows)
    cluster, sq = nearest_centre("selected", centres)
    return rows.select("shot_id", cluster.cast("int").alias("cluster"), F.sqrt(sq).alias("distance"))


def ad_kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid shots and their summed squared distance to the nearest fixed centre."""
    rows = scaled_selected(spark, data_dir)
    centres = fixed_centres(rows)
    _, sq = nearest_centre("selected", centres)
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(sq).alias("cost"))


def ad_kmeans_fit(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Ten k-means centres (10 iterations) of the selected, scaled features; one row per centre."""
    from heldout.operators.cluster import fit_kmeans
    rows = scaled_selected(spark, data_dir)
    model = fit_kmeans(rows, "selected", CLUSTERS, 10, seed)
    out = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(out, "cluster int, center array<double>")


def ad_gmm_fit(spark: SparkSession, data_dir: str, k: int = 5, components: int = 20, seed: int = 11) -> DataFrame:
    """Five-component Gaussian mixture of the selected features projected on 20 principal directions.

    One row per component: weight, mean vector and covariance matrix (row-major rows).
    """
    from heldout.operators.cluster import fit_gmm
    from heldout.operators.pca import fit_pca, project
    rows = scaled_selected(spark, data_dir)
    proj = fit_pca(rows, "selected", components)
    projected = RunFolder(spark, "ad_gmm_fit").table(project(proj, rows, "selected", "pcs").select("pcs"), "projected")
    return fit_gmm(spark, projected, "pcs", k, seed)


def ad_select_cluster(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Held-out k-means cost of the selected features, with and without 20 principal components.

    Valid shots are split about 70/30 (seed 11, written); ten centres are fitted
    by k-means (10 iterations) on training rows in each space; the cost is the
    summed squared distance of test rows to their nearest centre.
    """
    from heldout.operators.cluster import fit_kmeans
    from heldout.operators.pca import fit_pca, project
    from heldout.operators.split import TEST, TRAIN, random_split
    from heldout.plans.experiment import widen, write_report
    run = RunFolder(spark, "ad_select_cluster")
    rows = random_split(scaled_selected(spark, data_dir, run), ["shot_id"], seed, 0.7)
    run.write(rows.select("shot_id", "part"), "split")
    proj = fit_pca(rows.where(F.col("part") == TRAIN), "selected", 20)
    rows = run.table(project(proj, rows, "selected", "pca20"), "projected")
    parts = []
    for variant, col in (("selected", "selected"), ("pca20", "pca20")):
        model = fit_kmeans(rows.where(F.col("part") == TRAIN), col, CLUSTERS, 10, seed)
        _, sq = nearest_centre(col, np.array([c for c in model.clusterCenters()]))
        parts.append(rows.where(F.col("part") == TEST).agg(
            F.sum(sq).alias("test_cost"), F.count(F.lit(1)).alias("n_test")).withColumn("variant", F.lit(variant)))
    wide = parts[0].unionByName(parts[1])
    report = write_report(spark, run, wide, ["variant"], ["test_cost", "n_test"])
    return widen(report, ["variant"], ["test_cost", "n_test"]).withColumn("n_test", F.col("n_test").cast("bigint"))


def ad_libsvm_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid shots written as LIBSVM text (shot_id + 1 as feature 4126) and read back with width 4126."""
    from heldout.sources.libsvm import read_libsvm, to_libsvm_line, write_libsvm_text
    run = RunFolder(spark, "ad_libsvm_roundtrip")
    v = valid_shots(spark, data_dir)
    line = to_libsvm_line(F.col("label"), F.col("indices"), F.col("values"),
                          [(AD_WIDTH + 1, (F.col("shot_id") + 1).cast("double"))])
    path = write_libsvm_text(v.select(line.alias("line")), "line", run.sub("libsvm"))
    back = read_libsvm(spark, path, AD_WIDTH + 1)
    # The stored entries of each vector, shot id last: the work grows with them, not with the declared width.
    stored = F.unwrap_udt("features")
    entries = back.select("label", F.arrays_zip(stored["indices"].alias("i"), stored["values"].alias("v")).alias("entries"))
    kept = F.filter("entries", lambda e: (e["i"] < AD_WIDTH) & (e["v"] != 0))
    rows = entries.select((F.element_at("entries", -1)["v"] - 1).cast("bigint").alias("shot_id"), "label", kept.alias("kept"))
    return rows.select("shot_id", "label", F.col("kept.i").alias("indices"), F.col("kept.v").alias("values"))


_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Reference SQL of the LIBSVM parse and dense division (DuckDB dialect), used by the tests.
AD_LIBSVM_PARSE_SQL = f"""
WITH s AS (SELECT shot_id, CASE WHEN suffix(libsvm, ' ') THEN libsvm[1:length(libsvm) - 1] ELSE libsvm END AS t
           FROM ad_shots),
p AS (SELECT shot_id, string_split(t, ' ') AS toks FROM s),
q AS (SELECT shot_id, toks[1] AS lab, toks[2:] AS feats FROM p),
r AS (SELECT shot_id, lab,
             list_transform(feats, lambda f: TRY_CAST(split_part(f, ':', 1) AS INTEGER)) AS idx,
             list_transform(feats, lambda f: TRY_CAST(split_part(f, ':', 2) AS DOUBLE)) AS vals,
             regexp_full_match(lab, '{_NUMBER}')
             AND coalesce(list_bool_and(list_transform(feats, lambda f: regexp_full_match(f, '[0-9]{{1,9}}:{_NUMBER}'))),
                          true) AS tok_ok
      FROM q),
v AS (SELECT *, tok_ok
             AND coalesce(list_bool_and(list_transform(idx, lambda i: i BETWEEN 1 AND {AD_WIDTH})), true)
             AND coalesce(list_bool_and(list_transform(range(2, len(idx) + 1), lambda k: idx[k] > idx[k - 1])), true)
             AS valid
      FROM r)
SELECT shot_id, valid, CASE WHEN valid THEN lab::DOUBLE END AS label,
       CASE WHEN valid THEN list_transform(idx, lambda i: (i - 1)::INTEGER) END AS indices,
       CASE WHEN valid THEN vals END AS "values"
FROM v"""

AD_CHISQ_SELECT_SQL = f"""
WITH parsed AS ({AD_LIBSVM_PARSE_SQL}),
valid AS (SELECT label, indices, "values" FROM parsed WHERE valid),
tot AS (SELECT label, count(*) AS nc FROM valid GROUP BY label),
n AS (SELECT sum(nc) AS n FROM tot),
e AS (SELECT label, unnest(indices) AS i, unnest("values") AS v FROM valid),
nz AS (SELECT i, v, label, count(*) AS o FROM e WHERE v <> 0 GROUP BY ALL),
cells AS (
    SELECT iv.i, iv.v, tot.label, coalesce(nz.o, 0) AS o
    FROM (SELECT DISTINCT i, v FROM nz) iv CROSS JOIN tot
    LEFT JOIN nz ON nz.i = iv.i AND nz.v = iv.v AND nz.label = tot.label
    UNION ALL
    SELECT f.i, 0.0, tot.label, tot.nc - coalesce(s.o, 0)
    FROM (SELECT range::INTEGER AS i FROM range(0, {AD_WIDTH})) f CROSS JOIN tot
    LEFT JOIN (SELECT i, label, sum(o) AS o FROM nz GROUP BY ALL) s ON s.i = f.i AND s.label = tot.label),
rt AS (SELECT i, v, sum(o) AS r FROM cells GROUP BY ALL),
chi AS (SELECT c.i, sum(CASE WHEN rt.r > 0 THEN (c.o - rt.r * tot.nc / n.n) ^ 2 / (rt.r * tot.nc / n.n) ELSE 0 END)
               AS stat
        FROM cells c JOIN rt ON rt.i = c.i AND rt.v = c.v JOIN tot ON tot.label = c.label, n GROUP BY c.i),
rounded AS (SELECT i, CASE WHEN stat = 0 THEN 0.0
                           ELSE round(stat / pow(10.0, floor(log10(abs(stat))) - 11))
                                * pow(10.0, floor(log10(abs(stat))) - 11) END AS statistic
            FROM chi)
SELECT (i + 1)::INTEGER AS feature_index, statistic, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (ORDER BY statistic DESC, i) AS rank FROM rounded)
WHERE rank <= 30"""

AD_VECTOR_DIVIDE_SQL = f"""
WITH parsed AS ({AD_LIBSVM_PARSE_SQL})
SELECT shot_id, label,
       list_transform(range(0, {AD_WIDTH}),
                      lambda j: coalesce(list_extract("values", list_position(indices, j::INTEGER)), 0.0) / 16.0) AS dense
FROM parsed WHERE valid"""

AD_SCALE_DIVIDE_SELECT_SQL = f"""
WITH parsed AS ({AD_LIBSVM_PARSE_SQL}),
chosen AS (SELECT list_sort(list(feature_index - 1)) AS picks FROM ({AD_CHISQ_SELECT_SQL})),
rows AS (SELECT shot_id, label,
                list_transform(picks, lambda j: coalesce(list_extract("values", list_position(indices, j)), 0.0)) AS x
         FROM parsed, chosen WHERE valid),
long AS (SELECT shot_id, unnest(range(1, 31)) AS k, unnest(x) AS v FROM rows),
sd AS (SELECT k, stddev_samp(v) AS s FROM long GROUP BY k),
sds AS (SELECT list(s ORDER BY k) AS s FROM sd)
SELECT shot_id, label,
       list_transform(range(1, 31), lambda k: CASE WHEN sds.s[k] = 0 THEN 0.0 ELSE x[k] / sds.s[k] / 16.0 END) AS selected
FROM rows, sds"""

_KMEANS_DIST_SQL = f"""
WITH sel AS ({AD_SCALE_DIVIDE_SELECT_SQL}),
cent AS (SELECT list(selected ORDER BY shot_id) AS c FROM (SELECT * FROM sel ORDER BY shot_id LIMIT 10)),
d AS (SELECT shot_id,
             list_transform(range(1, len(c) + 1),
                            lambda j: list_sum(list_transform(range(1, 31),
                                                              lambda k: (selected[k] - c[j][k]) ^ 2))) AS dist
      FROM sel, cent)"""

AD_KMEANS_ASSIGN_SQL = _KMEANS_DIST_SQL + """
SELECT shot_id, (list_position(dist, list_min(dist)) - 1)::INTEGER AS cluster, sqrt(list_min(dist)) AS distance FROM d"""

AD_KMEANS_COST_SQL = _KMEANS_DIST_SQL + """
SELECT count(*)::BIGINT AS n_rows, sum(list_min(dist)) AS cost FROM d"""


# Reference SQL of the commercial breaks (DuckDB dialect), used by the tests.
AD_BREAK_LOG_SQL = r"""
WITH s AS (SELECT *, split_part(libsvm, ' ', 1) AS label FROM ad_shots),
t AS (SELECT *, label::DOUBLE > 0 AS commercial FROM s WHERE regexp_full_match(label, '[+-]?[0-9]+(\.[0-9]+)?')),
n AS (SELECT *, count(*) FILTER (NOT commercial) OVER (PARTITION BY channel_id ORDER BY aired_at, shot_id
                                                     ROWS UNBOUNDED PRECEDING) AS break FROM t)
SELECT arg_min(shot_id, (aired_at, shot_id)) AS first_shot_id, channel_id, any_value(channel_name) AS channel_name,
       min(aired_at) AT TIME ZONE 'UTC' AS started_at, max(aired_at) AT TIME ZONE 'UTC' AS last_shot_at, count(*) AS n_shots
FROM n LEFT JOIN channels USING (channel_id) WHERE commercial GROUP BY channel_id, break"""
