"""Quality rules for texts: fixed limits, and robust multivariate outliers per language and source.

Each text is described by four statistics.  For every language and source the
minimum-covariance-determinant estimate finds the centre and spread of the
ordinary texts: it looks for the three quarters of them with the tightest
covariance, by repeatedly keeping those nearest to the last estimate.  As this
only improves on where it starts, it runs from three first estimates at once, and
the result with the least determinant stands.  Texts too far from their centre by
Mahalanobis distance are rejected.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from attention_curves.session import cut_lineage

SPACE = "[ \\t-\\r]+"
GROUP = ["lang_key", "source_key"]
# What is measured, and the least spread that counts: a share of texts with no symbols at all has none of its own.
FEATURES = {
    "word_length": ("log(word_chars / n_words)", 0.06),
    "symbols": ("log1p(20 * n_symbols / n_words)", 0.25),
    "duplicate_lines": ("log1p(n_dup_lines)", 0.35),
    "repetition": ("sqrt(n_repeat_words / n_words)", 0.12),
}
NAMES = list(FEATURES)
ROUNDS = 3
SMALL = 50_000  # groups whose estimates travel to all tasks, some 15 MB
SALTS = 32  # parts of each group's texts where there are more groups
MEDIAN_DISTANCE = 3.3567  # median of the chi-squared distribution with four degrees of freedom
LIMIT = 60.0  # squared distance; ordinary texts, short ones too, stay well below


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    def spread(sorted_: Column) -> Column:
        same = lambda x, i: (F.get(sorted_, i - 1)["h"].eqNullSafe(x["h"])) | (F.get(sorted_, i + 1)["h"].eqNullSafe(x["h"]))
        places = F.sort_array(F.transform(F.filter(sorted_, same), lambda x: x["at"]))
        covered = lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, b: a + b)
        return _with(places, covered)

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        several = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            _with(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))), spread))
        return F.when(F.size(w) < 4, 0).otherwise(_with(hashes, several))

    return _with(words, count)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of each text, beside ``doc_id, lang, source``; a null text counts as empty."""
    words = F.array_remove(F.split("text", SPACE), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return (docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", "lang", "source", _with(words, lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
                F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
            .select("doc_id", "lang", "source", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words"))


def _with_groups(rows: DataFrame, groups: DataFrame, n_groups: int) -> DataFrame:
    """Every row beside what is known of its group, once for each estimate.  However many rows a group has, they stay spread over tasks."""
    keys = [*GROUP, "start"] if "start" in rows.columns else GROUP
    if n_groups <= SMALL:
        return rows.join(F.broadcast(groups), keys)
    salted = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in keys]), F.lit(SALTS)).cast("int")
    return rows.withColumn("salt", salt).join(salted, [*keys, "salt"]).drop("salt")


def _distance(rows: DataFrame, groups: DataFrame, n_groups: int) -> DataFrame:
    """Squared Mahalanobis distance of every row, by forward substitution with its group's Cholesky factor."""
    out = _with_groups(rows, groups, n_groups)
    for i, x in enumerate(NAMES):
        below = sum((F.col(f"f{i}{j}") * F.col(f"z{j}") for j in range(i)), F.lit(0.0))
        out = out.withColumn(f"z{i}", (F.col(x) - F.col(f"m{i}") - below) / F.col(f"f{i}{i}"))
    start = ["start"] if "start" in groups.columns else []
    return out.select(*rows.columns, *start, sum(F.col(f"z{i}") ** 2 for i in range(len(NAMES))).alias("distance"))


def _factor(groups: DataFrame) -> DataFrame:
    """Cholesky factors ``f`` of the groups' covariances ``c``, each with the least spread added."""
    for i in range(len(NAMES)):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"f{i}{k}") * F.col(f"f{j}{k}") for k in range(j)), F.lit(0.0))
            least = FEATURES[NAMES[i]][1] ** 2
            # Rounding must not turn a spread that another statistic explains wholly into a negative one.
            groups = groups.withColumn(f"f{i}{j}", F.sqrt(F.greatest(rest + least, F.lit(least))) if i == j else rest / F.col(f"f{j}{j}"))
    return groups


def _spread() -> list[Column]:
    """Aggregates for centre ``m`` and covariance ``c`` of a group's statistics."""
    return [*[F.avg(x).alias(f"m{i}") for i, x in enumerate(NAMES)],
            *[F.covar_pop(NAMES[i], NAMES[j]).alias(f"c{i}{j}") for i in range(len(NAMES)) for j in range(i + 1)]]


def first_estimates(rows: DataFrame) -> DataFrame:
    """Three estimates per group to start from, told apart by ``start``.

    Medians and quartiles (0) ignore how the statistics depend on each other; the
    covariance of all texts (1) doesn't, but outliers draw it to them; that of
    values clipped near the medians (2) lies between the two.
    """
    size = range(len(NAMES))
    quartiles = rows.groupBy(GROUP).agg(*[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, x in enumerate(NAMES)])
    scale = lambda i: (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349
    medians = cut_lineage(quartiles.select(*GROUP, F.lit(0).alias("start"), *[F.col(f"q{i}")[1].alias(f"m{i}") for i in size],
                                           *[(scale(i) ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in size for j in range(i + 1)]))
    reach = lambda i: 2 * F.sqrt(F.col(f"c{i}{i}") + FEATURES[NAMES[i]][1] ** 2)
    clipped = _with_groups(rows, medians.drop("start"), medians.count()).select(
        *GROUP, *[F.greatest(F.col(f"m{i}") - reach(i), F.least(F.col(f"m{i}") + reach(i), F.col(x))).alias(x) for i, x in enumerate(NAMES)])
    others = [x.groupBy(GROUP).agg(*_spread()).withColumn("start", F.lit(n)) for n, x in enumerate((rows, clipped), 1)]
    return medians.unionByName(others[0]).unionByName(others[1])


def fit_groups(rows: DataFrame) -> DataFrame:
    """Centre ``m``, spread ``f``, its ``determinant`` and typical distance of each group's tightest three quarters.

    One row per group; every step sums over all rows, however many a group has.
    """
    estimates = cut_lineage(_factor(first_estimates(rows)))
    n_estimates = estimates.count()
    for _ in range(ROUNDS):
        near = _distance(rows, estimates, n_estimates)
        nearest = near.groupBy(*GROUP, "start").agg(F.percentile_approx("distance", 0.75, 1000).alias("most"))
        estimates = cut_lineage(_factor(_with_groups(near, nearest, n_estimates).filter("distance <= most").groupBy(*GROUP, "start").agg(*_spread())))
    determinant = F.lit(1.0)
    for i in range(len(NAMES)):
        determinant *= F.col(f"f{i}{i}") ** 2
    values = [c for c in estimates.columns if c[0] in "mf"] + ["determinant"]
    best = F.min_by(F.struct(*values), F.struct("determinant", "start"))
    groups = cut_lineage(estimates.withColumn("determinant", determinant).groupBy(GROUP).agg(best.alias("best")).select(*GROUP, "best.*"))
    typical = _distance(rows, groups, n_estimates).groupBy(GROUP).agg(F.percentile_approx("distance", 0.5, 1000).alias("typical"))
    return cut_lineage(groups.join(typical, GROUP))


def judge_quality(docs: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Statistics and verdict of each text: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, distance, kept``.

    A text fails the fixed limits with under 50 words or with over half of them
    in repeated three-word windows; a null text counts as empty and fails.  Of
    the others, those beyond ``limit`` from the centre of their language and
    source are not kept.  A null language or source is a group of its own.
    Repeated rows are judged each; other columns are ignored.
    """
    stats = cut_lineage(text_statistics(docs).withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")))
    rows = (stats.filter("NOT base_failed")
            .withColumns({"lang_key": F.struct("lang"), "source_key": F.struct("source")})  # a struct joins nulls too
            .withColumns({name: F.expr(rule) for name, (rule, _) in FEATURES.items()}))
    groups = fit_groups(rows.select(*GROUP, *NAMES))
    # A group whose texts spread less than expected is not held to a narrower limit.
    scaled = F.col("distance") / F.greatest(F.col("typical") / MEDIAN_DISTANCE, F.lit(1.0))
    n_groups = groups.count()
    judged = _with_groups(_distance(rows, groups, n_groups), groups.select(*GROUP, "typical"), n_groups).withColumn("distance", scaled)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    failed = stats.filter("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.select(*columns, "distance", (F.col("distance") <= limit).alias("kept")).union(failed)
