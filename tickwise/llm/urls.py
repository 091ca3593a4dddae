"""URL filter: allow and block rules first, then gradient-boosted trees on the URL's own characters."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.frames import materialize, small_side

#: Host terms, between dots or hyphens, that label a URL as unwanted for training.
BLOCKED_TERMS = ("ads", "adult", "bets", "casino", "malware", "phishing", "pills", "porn", "spam", "warez")
#: Most labelled URLs of each class that the trees are fitted on.
SAMPLE = 10_000
TREES, DEPTH = 10, 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)\A.*?://([^/?#]*)([^?#]*)"

FEATURES = ("length", "host_length", "host_labels", "depth", "digit_ratio", "hyphens", "entropy", "parameters",
            "suffix_urls", "suffix_blocked")


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, AFTER_SCHEME, 1), UPPER, LOWER), F.regexp_extract(url, AFTER_SCHEME, 2)


def host_suffix() -> Column:
    """What follows the last dot of the column ``host``."""
    return F.substring_index("host", ".", -1)


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of the rules (``host/path`` to verdict) that fits, or null.

    A rule fits its host and all subdomains, for paths that start with its own.
    The rules become one expression, which suits lists of up to some hundred.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the longest is asked first
        name, slash, start = rule.partition("/")
        fits = F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), rule).otherwise(fits)
    return fits


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (page_id, url, host, path, ...) with the measures of FEATURES that need no labels, and the host's suffix."""
    letters = F.array_distinct(F.split("host", ""))
    share = lambda c: 1 - F.length(F.replace("host", c)) / F.length("host")
    entropy = F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c)))
    size = F.coalesce(F.length("url"), F.lit(0))
    query = F.regexp_extract("url", r"(?s)\?([^#]*)", 1)
    count = lambda text, char: (F.length(text) - F.length(F.replace(text, F.lit(char)))).cast("double")
    return urls.withColumns({
        "length": size.cast("double"), "host_length": F.length("host").cast("double"), "host_labels": count("host", "."),
        "depth": count("path", "/"), "digit_ratio": F.coalesce(F.regexp_count("url", F.lit("[0-9]")) / F.greatest(size, F.lit(1)), F.lit(0.0)),
        "hyphens": count("host", "-"), "entropy": F.when(F.length("host") > 0, entropy).otherwise(0.0),
        "parameters": F.when(F.coalesce(F.length(query), F.lit(0)) > 0, count(query, "&") + 1).otherwise(0.0),
        "suffix": host_suffix()})


class UrlModel:
    """Trees fitted on labelled URLs, with the statistics of host suffixes that they use."""

    def __init__(self, labelled: DataFrame, sample: int = SAMPLE):
        """``labelled``: (page_id, url, host, path, blocked). The trees see at most ``sample`` URLs of each class,
        those of smallest hash, weighted to the class's share of the table, and the suffix statistics all; with one class only there is nothing to learn, and nothing is blocked."""
        order = F.xxhash64("url"), F.col("page_id")
        some = [labelled.where(F.col("blocked") == b).orderBy(*order).limit(sample) for b in (True, False)]
        rows = materialize(lexical_features(some[0].union(some[1])).coalesce(1), "url-sample")
        counts = materialize(labelled.groupBy(host_suffix().alias("suffix")).agg(
            F.count("*").alias("urls"), F.count_if("blocked").alias("unwanted")), "url-suffixes")
        self.suffixes = small_side(counts).select("suffix", F.log1p("urls").alias("suffix_urls"),
                                                  ((F.col("unwanted") + 1) / (F.col("urls") + 2)).alias("suffix_blocked"))
        self.model = None
        unwanted, wanted = counts.agg(F.sum("unwanted"), F.sum(F.col("urls") - F.col("unwanted"))).first()
        if unwanted and wanted:
            # Each URL stands for as many of its class as the sample leaves out.
            weight = F.when(F.col("blocked"), max(1.0, unwanted / sample)).otherwise(max(1.0, wanted / sample))
            data = self._vectors(rows).select("features", F.col("blocked").cast("double").alias("label"), weight.alias("weight"))
            self.model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, weightCol="weight").fit(data)

    def _vectors(self, urls: DataFrame) -> DataFrame:
        joined = urls.join(self.suffixes, "suffix", "left").fillna({"suffix_urls": 0.0, "suffix_blocked": 0.5})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(joined)

    def blocked_chance(self, urls: DataFrame) -> DataFrame:
        """``urls`` (page_id, url, host, path, ...) with the column ``chance``: how likely each is unwanted."""
        if self.model is None:
            return urls.withColumn("chance", F.lit(0.0))
        scored = self.model.transform(self._vectors(lexical_features(urls)))
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("chance"))


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, host, path, rule, verdict, chance) of every row of ``pages`` (page_id, url).

    The longest rule that fits decides; elsewhere the trees do, trained on the
    table's own URLs as labelled by the terms in BLOCKED_TERMS. Null URLs and
    those without a host are allowed unless a rule says otherwise.
    """
    host, path = host_and_path("url")
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    labelled = urls.where("host != ''").withColumn("blocked", F.col("host").rlike(rf"(^|[.-])({'|'.join(BLOCKED_TERMS)})([.-]|$)"))
    scored = UrlModel(labelled).blocked_chance(urls)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    return (scored.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
            .select("page_id", "host", "path", "rule",
                    F.coalesce(verdicts[F.col("rule")], F.when((F.col("host") != "") & (F.col("chance") > 0.5), "block")
                               .otherwise("allow")).alias("verdict"), "chance"))
