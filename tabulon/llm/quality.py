"""Quality rules for documents, judged together with the record of the host they come from.

Each document is measured against a few rules. Two of them reject it outright: too few words,
or too many words inside repeated five-word passages. The others (symbols, repeated lines, odd
word lengths) are only hints. A host whose documents break rules much more often than the corpus's do
loses the benefit of the doubt, and its documents that show such a hint go too. A document that breaks no rule always stays.

Host rates are shrunk towards the corpus with a beta prior fitted to all hosts, so a host with
three pages isn't condemned for one bad page. Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .words import text_or_empty, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_SYMBOLS_PER_WORD = 0.3
MAX_REPEATED_LINES = 0.3
WORD_CHARS = (2.0, 15.0)
#: How many times the corpus's failure rate a host may have.
MAX_HOST_EXCESS = 1.5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``row, host``, the counts in ``COUNTS``, ``base_failed`` and ``hinted`` per document.

    ``row`` holds the document's own columns, so their names can't clash. A null text counts as
    empty, which fails for having too few words.
    """
    body = text_or_empty("text")
    lines = F.filter(F.split(body, "\n"), lambda x: F.translate(x, " \t\n\x0b\f\r", "") != "")
    first = docs.select(F.struct("*").alias("row"), F.col(host).alias("host"),
                        F.col(text).alias("text")).select(
        "row", "host", words(body).alias("words"), F.length(body).alias("n_chars"),
        F.length(F.translate(body, " \t\n\x0b\f\r", "")).cast("bigint").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        lines.alias("lines"))
    size = F.size("words")
    hashed = first.select(
        "row", "host", size.cast("bigint").alias("n_words"), "word_chars", "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(size >= WINDOW, F.transform(
            F.sequence(F.lit(1), size - WINDOW + 1),
            lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).alias("windows"))
    # Only documents with a repeated window need their windows sorted to find where those stand.
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn("windows", F.when(repeated, F.array_sort(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def twin(x: Column, i: Column) -> Column:
        at = lambda j: F.get("windows", j)["h"]
        return F.coalesce(x["h"] == at(i - 1), F.lit(False)) | F.coalesce(x["h"] == at(i + 1), F.lit(False))

    placed = ordered.withColumn("starts", F.array_sort(F.transform(
        F.filter("windows", twin), lambda x: x["i"])))
    # A window adds the words that the one before it doesn't already cover.
    added = F.transform("starts", lambda x, i: F.coalesce(
        F.least(F.lit(WINDOW), x - F.get("starts", i - 1)), F.lit(WINDOW)).cast("bigint"))
    counted = placed.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(added, F.lit(0).cast("bigint"), lambda a, x: a + x), F.lit(0).cast("bigint")))
    n = F.col("n_words")
    hints = ((F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * n)
             | (F.col("n_dup_lines") > MAX_REPEATED_LINES * F.col("n_lines"))
             | ~(F.col("word_chars") / F.greatest(n, F.lit(1))).between(*WORD_CHARS))
    return counted.select(
        "row", "host", *COUNTS,
        ((n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)).alias("base_failed"),
        hints.alias("hinted"))


def host_rates(measured: DataFrame) -> DataFrame:
    """``host, documents, failures, rate, corpus_rate``: each host's failure rate, shrunk to the corpus's.

    The beta prior has the mean and variance of the hosts' own rates (method of moments). Hosts
    that don't differ by more than chance all get nearly the corpus's rate.
    """
    hosts = stage(measured.groupBy("host").agg(
        F.count("*").alias("documents"),
        F.count_if(F.col("base_failed") | F.col("hinted")).alias("failures")), "host-failures")
    n, k = F.col("documents"), F.col("failures")
    total = hosts.agg(F.sum(n).alias("n"), F.sum(k).alias("k"), F.count("*").alias("hosts")).first()
    if not total.n:
        return hosts.withColumns({"rate": F.lit(0.0), "corpus_rate": F.lit(0.0)})
    mean = (total.k + 0.5) / (total.n + 1)
    spread = hosts.agg(F.sum(n * F.pow(k / n - mean, 2)).alias("s"), F.sum(n * n).alias("nn")).first()
    chance = mean * (1 - mean)
    weight = total.n - spread.nn / total.n
    between = (spread.s - (total.hosts - 1) * chance) / weight if weight > 0 else 0.0
    strength = max(1.0, chance / between - 1) if between > 0 else 1e6
    return hosts.withColumns({"rate": (k + mean * strength) / (n + strength), "corpus_rate": F.lit(float(mean))})


def judge(measured: DataFrame, max_excess: float = MAX_HOST_EXCESS) -> DataFrame:
    """``measured`` with ``host_rate`` and ``kept``. Read ``measured`` from a stored table: it is
    used twice, once for the hosts and once for the documents."""
    rates = stage(host_rates(measured), "host-rates").select(
        F.col("host").alias("rated_host"), F.col("rate").alias("host_rate"), (F.col("rate") > max_excess * F.col("corpus_rate")).alias("bad_host"))
    joined = measured.join(rates, F.col("host").eqNullSafe(F.col("rated_host")), "left").drop("rated_host")
    return joined.withColumn("kept", ~F.col("base_failed") & ~(F.col("hinted") & F.col("bad_host"))).drop("bad_host")


def good_documents(docs: DataFrame, text: str = "text", host: str = "source",
                   max_excess: float = MAX_HOST_EXCESS) -> DataFrame:
    """The documents that pass, with their own columns. An empty table gives an empty table."""
    judged = judge(stage(measure(docs, text, host), "measured-documents"), max_excess)
    return judged.where("kept").select("row.*")
