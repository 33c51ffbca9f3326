"""Quality rules: fixed limits on text statistics, then robust multivariate outliers.

Documents of one language and source should look alike. Four transformed statistics of each text form
a vector; per language and source, the minimum covariance determinant (mean and covariance of the most
concentrated part of the vectors) tells what is usual there, and a document whose Mahalanobis distance
from it is too large is rejected. The fewer documents a group has, the more its estimates lean on those of its language. Junk cannot shift these estimates the way it shifts a plain mean.
Everything is DataFrame expressions; nothing runs in Python workers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.session import new_run_dir
from airlens.sources.tables import read_table, write_and_reload

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
# The 75th percentile of the squared distance in a normal cloud of four dimensions.
CHI2_75 = 5.385


@dataclass(frozen=True)
class OutlierRules:
    """min_words and max_repeat_pct are the fixed limits. core: the share of a group that its estimates
    rest on. steps: concentration steps from each start. prior: a group's estimates are
    averaged with its language's, which count like so many documents, a language's with the whole corpus's, and those
    with a spread `wide` times the least one, so that a handful of documents rejects nothing. cutoff: the largest squared
    distance (chi-square scale, four dimensions; one normal vector in 20,000 lies beyond 25). spread: the
    least standard deviation assumed for each vector element, so that a very uniform group does not reject
    documents for trifles such as one repeated boilerplate line."""

    min_words: int = 50
    max_repeat_pct: int = 50
    core: float = 0.75
    steps: int = 3
    prior: int = 100
    wide: float = 10.0
    cutoff: float = 25.0
    spread: tuple[float, float, float, float] = (0.1, 0.12, 0.25, 0.25)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc, stats): the whole row as a struct beside the statistics of its text.

    Words are the runs between white space (space and control characters 9 to 13); word_chars counts
    their code points. n_lines counts lines with a word and n_dup_lines those that equal an earlier one.
    n_repeat_words counts the words inside three-word windows that occur at least twice in the text, the
    first occurrence included. A null or empty text has none of anything. Windows are compared by 64-bit
    hash within one text.
    """
    whole = F.coalesce(F.col(f"doc.`{text}`"), F.lit(""))
    step = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(whole, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    step = step.select(
        "doc", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("transform(slice(words, 1, greatest(size(words) - 2, 0)),"
               " (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))").alias("windows"),
    )
    # Only texts that repeat a window pay for sorting them.
    stats = [F.col(c) for c in STATISTICS if c != "n_repeat_words"]
    step = step.select("doc", *stats, F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).alias("sorted"))
    step = step.select("doc", *stats, F.expr(
        "sort_array(transform(filter(sorted, (x, k) -> x.h <=> get(sorted, k - 1).h or x.h <=> get(sorted, k + 1).h), x -> x.i))"
    ).alias("at"))
    covered = F.expr("aggregate(transform(at, (p, k) -> least(3, coalesce(get(at, k + 1) - p, 3))), 0L, (a, b) -> a + b)")
    return step.select("doc", F.struct(*stats, F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words")).alias("stats"))


def _fails_limits(rules: OutlierRules) -> Column:
    n = F.col("stats.n_words")
    return (n < rules.min_words) | (100 * F.col("stats.n_repeat_words") > rules.max_repeat_pct * n)


def _vector() -> list[Column]:
    """Mean word length, symbols, repeated lines and repeated words, transformed towards a normal shape."""
    s = lambda name: F.greatest(F.col(f"stats.{name}").cast("double"), F.lit(1.0 if name in ("n_words", "n_lines", "word_chars") else 0.0))
    return [
        F.log(s("word_chars") / s("n_words")),
        F.sqrt(s("n_symbols") / s("n_words")),
        F.sqrt(s("n_dup_lines") / s("n_lines")),
        F.sqrt(s("n_repeat_words") / s("n_words")),
    ]


def _pairs(d: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(d) for j in range(i + 1)]


def _distance(d: int) -> Column:
    """Squared Mahalanobis distance of x from the mean m under the Cholesky factor l, by substitution."""
    z: list[Column] = []
    for i in range(d):
        rest = F.col("x")[i] - F.col("m")[i]
        for j in range(i):
            rest = rest - F.col("l")[i * (i + 1) // 2 + j] * z[j]
        z.append(rest / F.col("l")[i * (i + 1) // 2 + i])
    return sum((v * v for v in z[1:]), z[0] * z[0])


def _factor(estimates: DataFrame, spread: tuple[float, ...]) -> DataFrame:
    """Add l, the Cholesky factor of the covariance c with the least spread added, and logdet. Matrices are lower
    triangles, row by row."""
    out, d = estimates, len(spread)
    for n, (i, j) in enumerate(_pairs(d)):
        cov = F.col("c")[n] + (F.lit(spread[i] ** 2) if i == j else 0)
        for k in range(j):
            cov = cov - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        # The floor guards against rounding below zero.
        out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(cov, F.lit(1e-9))) if i == j else cov / F.col(f"l{j}{j}"))
    logdet = sum((F.log(f"l{i}{i}") for i in range(1, d)), F.log("l00"))
    return out.select(*estimates.columns, F.array(*(f"l{i}{j}" for i, j in _pairs(d))).alias("l"), logdet.alias("logdet"))


def _estimates(sums: DataFrame, spread: tuple[float, ...]) -> DataFrame:
    """Mean, covariance and factor from sums."""
    n, d = F.col("n").cast("double"), len(spread)
    out = sums.withColumn("m", F.array(*(F.col(f"s{i}") / n for i in range(d))))
    out = out.withColumn("c", F.array(*(F.col(f"p{i}{j}") / n - F.col("m")[i] * F.col("m")[j] for i, j in _pairs(d))))
    return _factor(out.select("pool", "start", "m", "c"), spread)


def _lean(own: DataFrame, parents: DataFrame, tree: DataFrame, prior: int, d: int) -> DataFrame:
    """(pool, m, c): own estimates averaged with the parent's, which count like `prior` documents."""
    up = parents.select(F.col("pool").alias("parent"), F.col("m").alias("pm"), F.col("c").alias("pc"))
    w = F.col("n") / (F.col("n") + prior)
    rows = own.join(tree, "pool").join(up, "parent").withColumn("w", w)
    apart = [F.col("m")[i] - F.col("pm")[i] for i in range(d)]
    mean = F.array(*(F.col("pm")[i] + F.col("w") * apart[i] for i in range(d)))
    cov = F.array(*(F.col("w") * F.col("c")[k] + (1 - F.col("w")) * (F.col("pc")[k] + F.col("w") * apart[i] * apart[j])
                    for k, (i, j) in enumerate(_pairs(d))))
    return rows.select("pool", "n", mean.alias("m"), cov.alias("c"))


def _moments(d: int) -> list[Column]:
    x = F.col("x")
    return [F.count("*").alias("n"), *(F.sum(x[i]).alias(f"s{i}") for i in range(d)),
            *(F.sum(x[i] * x[j]).alias(f"p{i}{j}") for i, j in _pairs(d))]


def fit_outlier_model(measured: DataFrame, rules: OutlierRules, out_dir: str) -> DataFrame:
    """(lang, source, m, l, scale): the robust estimates for each language and source.

    measured has lang, source and stats. There is a pool for each language and source, for each language, and for
    all. Each starts twice, from the vectors nearest its medians
    and from its plain mean and covariance; every step keeps the core share nearest the last estimates
    and estimates again, which never raises the determinant. The start that ends with the lower
    determinant counts. Then smaller pools lean on larger ones. scale brings the core's distances to those of a normal
    cloud. Estimates are small tables, one row per pool, written under out_dir between steps.
    """
    spark, d = measured.sparkSession, len(rules.spread)
    store = lambda df, name: write_and_reload(spark, df, f"{out_dir}/{name}")
    group, language = F.xxhash64(F.lit(2), F.to_json(F.struct("lang", "source"))), F.xxhash64(F.lit(1), F.to_json(F.struct("lang")))
    whole = F.lit(0).cast("long")
    pools = store(measured.select("lang", "source").distinct().select("lang", "source", group.alias("pool"), language.alias("parent")), "pools")
    vectors = store(measured.select(F.array(*_vector()).alias("x"), F.explode(F.array(group, language, whole)).alias("pool")), "vectors")

    middle = vectors.groupBy("pool").agg(*(F.percentile_approx(F.col("x")[i], 0.5, 1000).alias(f"m{i}") for i in range(d)))
    none = F.array(*[F.lit(0.0) for _ in _pairs(d)])
    medians = _factor(middle.select("pool", F.lit("median").alias("start"), F.array(*(f"m{i}" for i in range(d))).alias("m"), none.alias("c")), rules.spread)
    plain = vectors.groupBy("pool", F.lit("mean").alias("start")).agg(*_moments(d))
    estimate = store(medians.unionByName(_estimates(plain, rules.spread)), "start")
    for step in range(rules.steps):
        far = vectors.join(estimate, "pool").select("pool", "start", "x", _distance(d).alias("d2"))
        limit = store(far.groupBy("pool", "start").agg(F.percentile_approx("d2", rules.core, 1000).alias("limit")), f"limit{step}")
        core = far.join(limit, ["pool", "start"]).where("d2 <= limit")
        estimate = store(_estimates(core.groupBy("pool", "start").agg(*_moments(d)), rules.spread), f"step{step}")
    sizes = vectors.groupBy("pool").agg(F.count("*").alias("n"))
    best = estimate.groupBy("pool").agg(F.min_by(F.struct("m", "c"), F.struct("logdet", "start")).alias("e"))
    best = store(best.join(sizes, "pool").select("pool", "n", "e.*"), "best")

    up = lambda child, parent: pools.select(child.alias("pool"), parent.alias("parent")).distinct()
    wide = F.array(*(F.lit((rules.wide * rules.spread[i]) ** 2 if i == j else 0.0) for i, j in _pairs(d)))
    top = best.where(F.col("pool") == 0)
    # Stored step by step: each formula holds the one before it several times over.
    top = store(_lean(top, top.withColumn("c", wide), top.select("pool", F.col("pool").alias("parent")), rules.prior, d), "whole")
    languages = store(_lean(best, top, up(F.col("parent"), whole), rules.prior, d), "languages")
    groups = store(_lean(best, languages, up(F.col("pool"), F.col("parent")), rules.prior, d), "groups")
    fitted = store(_factor(groups, rules.spread), "fitted")
    far = vectors.join(fitted, "pool").select("pool", "n", _distance(d).alias("d2"))
    scale = far.groupBy("pool").agg(F.first("n").alias("n"), F.percentile_approx("d2", rules.core, 1000).alias("q"))
    # Distances shrink where the core is wider than a normal one, again by as much as the group has a say.
    own = F.least(F.lit(1.0), CHI2_75 / F.greatest("q", F.lit(1e-9)))
    scale = scale.select("pool", ((F.col("n") * own + rules.prior) / (F.col("n") + rules.prior)).alias("scale"))
    return store(pools.join(fitted.join(scale, "pool"), "pool").select("lang", "source", "m", "l", "scale"), "model")


def judge_documents(docs: DataFrame, rules: OutlierRules = OutlierRules(), keep_text: bool = False,
                    text: str = "text", lang: str = "lang", source: str = "source", key: str = "doc_id") -> DataFrame:
    """(doc, stats, base_failed, distance, kept) for every row, repeated rows included.

    doc is the whole row with keep_text, else only its key. Texts that fail the fixed limits (null and
    empty ones among them) aren't kept and don't enter the estimates. Null languages and sources are
    groups of their own. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    out_dir = new_run_dir(spark, "quality")
    name = lambda c: F.col(f"doc.`{c}`")
    rows = text_statistics(docs, text)
    measured = write_and_reload(spark, rows.select(
        F.col("doc") if keep_text else F.struct(name(key).alias(key)).alias("doc"), "stats", name(lang).alias("lang"), name(source).alias("source")
    ), f"{out_dir}/measured")
    passed = measured.where(~_fails_limits(rules))
    model = fit_outlier_model(passed, rules, out_dir)
    same = F.col("r.lang").eqNullSafe(F.col("e.lang")) & F.col("r.source").eqNullSafe(F.col("e.source"))
    d = len(rules.spread)
    judged = measured.alias("r").join(model.alias("e"), same, "left").select("doc", "stats", "m", "l", "scale").select(
        "doc", "stats", _fails_limits(rules).alias("base_failed"), F.array(*_vector()).alias("x"), "m", "l", "scale")
    judged = judged.select("doc", "stats", "base_failed", F.when(~F.col("base_failed"), _distance(d) * F.col("scale")).alias("distance"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= rules.cutoff))


def keep_quality_documents(docs: DataFrame, rules: OutlierRules = OutlierRules()) -> DataFrame:
    """The rows, unchanged, that pass the limits and are no outliers."""
    return judge_documents(docs, rules, keep_text=True).where("kept").select("doc.*")


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics and whether the limits and the outlier rule keep it."""
    judged = judge_documents(read_table(spark, data_dir, "documents"))
    return judged.select("doc.doc_id", "stats.*", "base_failed", "distance", "kept")
