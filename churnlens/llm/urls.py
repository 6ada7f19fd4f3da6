"""URL verdicts: host and path rules first, then logistic regression on hashed character n-grams."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rule and verdict: the host with all its subdomains, then the start of the path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Labelled addresses to learn from, invented for this purpose.
BLOCKED_URLS = """
casino-bonus.example/free-spins casino.example/slots/jackpot bet-now.example/odds/live poker-room.example/bonus
xxx-videos.example/watch/123 adult-cams.example/live porn-tube.example/video/99 hot-singles.example/chat
cheap-pills.example/buy/viagra pharmacy-discount.example/order/pills replica-watches.example/shop/cheap
free-download.example/crack/keygen warez.example/full-version-crack torrent-movies.example/download/free
click-ads.example/track?id=7 ads.tracker.example/pixel/1 adserver.example/banner/728x90 popup-ads.example/click/out
win-prize.example/claim/now get-rich.example/crypto/double-money loan-fast.example/payday/apply seo-links.example/buy-backlinks
login-verify.example/account/suspended secure-bank-update.example/signin/confirm
"""
ALLOWED_URLS = """
www.example/about blog.example/2021/05/first-post docs.example/guide/install news.example/world/article-1203
library.example/books/history university.example/courses/physics wiki.example/page/rivers museum.example/exhibitions
recipes.example/bread/rye weather.example/forecast/week city.example/council/minutes science.example/journal/volume-12
m.example/en/1203.html blog.example/de/897 www.example/fr/9027 shop.example/garden/tools forum.example/thread/4411
school.example/timetable health.example/advice/sleep travel.example/guides/norway archive.example/letters/1890
law.example/acts/2004 sports.example/results/athletics music.example/scores/bach
"""

_FEATURES = 1 << 14
_GRAM_SIZES = (3, 4)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams; those of the host are told apart from those of the path."""
    def of(part: Column, mark: str) -> list[Column]:
        framed = F.concat(F.lit("^"), F.translate(part, _UPPER, _LOWER), F.lit("$"))
        return [F.transform(F.sequence(F.lit(1), F.greatest(F.length(framed) - (n - 1), F.lit(1))),
                            lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n)))) for n in _GRAM_SIZES]
    return F.concat(*of(host, "h"), *of(path, "p"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table of ``url, label``; label 1 is to be blocked."""
    rows = [(f"http://{u}", 1.0) for u in BLOCKED_URLS.split()] + [(f"http://{u}", 0.0) for u in ALLOWED_URLS.split()]
    return spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(u).alias("url"), F.lit(y).alias("label")) for u, y in rows])))


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Learn to tell blocked from allowed addresses from a small table of ``url, label``."""
    grams = labelled.where("label IS NOT NULL").select("label", _grams(url_host(F.col("url")), url_path(F.col("url"))).alias("_grams")).coalesce(1)
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=_FEATURES, binary=True)
    model = LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.02, maxIter=50, threshold=0.6,
                               predictionCol="_blocked", probabilityCol="_probability", rawPredictionCol="_raw")
    return PipelineModel([hashing, model.fit(hashing.transform(grams))])


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: dict[str, str] = RULES,
               id_column: str = "page_id") -> DataFrame:
    """Return ``id, host, path, rule, verdict`` for every row of ``pages(id_column, url)``.

    The longest fitting rule decides; without one the model does.  A null url
    or one without ``://`` has an empty host and path.  Repeated rows are
    judged alike; other columns are ignored.  The whole path runs in Spark's
    own functions and needs no shuffle.
    """
    model = fit_url_model(labelled if labelled is not None else labelled_urls(pages.sparkSession))
    url = F.col("url").cast("string")
    parts = pages.select(F.col(id_column).cast("long").alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    judged = model.transform(parts.withColumn("_grams", _grams(F.col("host"), F.col("path"))))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    learnt = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return judged.select("id", "host", "path", rule.alias("rule"), F.coalesce(verdicts[rule], learnt).alias("verdict"))
