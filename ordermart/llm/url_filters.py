"""URL filters: fixed allow and block rules first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path. It learns from a small table of labelled URLs, so a misspelled or
newly registered unwanted host is caught by the pieces of its name. Parsing,
features, training and scoring all run as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.columns import bind, col, literal_table, lower_ascii, packed, unpacked

ALLOW, BLOCK = "allow", "block"

# Hand-labelled example URLs: what the classifier knows before a team adds its own.
UNWANTED_URLS = """
http://www.casino-royal.test/en/17.html
https://casino-jackpot.test/slots?page=2
https://m.wincasino.test/de/4410/
https://blog.poker-win.test/en/81#top
http://win-big-slots.test/fr/99?utm_source=feed
https://lucky-win.test/es/7431
https://sportbets.test/en/22.html
http://www.bets-online.test/de/310?page=2&ref=x
https://free-bets-now.test/en/5
https://blog.betsfree.test/fr/1288/
http://free-money-win.test/en/73#top
https://cheap-meds.test/en/640
https://www.pills-online.test/en/12.html
http://cheappills-shop.test/de/98?utm_source=feed
https://m.diet-pills.test/es/31/
https://cheap-watches.test/en/2018
http://adult-video.test/en/66
https://www.adult-cams.test/de/91#top
https://m.xxx-adult.test/fr/3.html
http://adultx-chat.test/en/120?page=2
https://ads-server.test/en/55
http://track-ads.test/de/18.html
https://m.adtrack-click.test/en/871/
https://www.ads-tracker.test/fr/40?utm_source=feed
http://click-track.test/es/14#top
https://spam-links.test/en/301
http://www.linkfarm.test/de/6.html
https://spamfarm-seo.test/en/77?page=2&ref=x
https://seo-farm.test/fr/512/
http://blog.spam-blog.test/en/9
"""
ORDINARY_URLS = """
http://www.northern-library.test/en/17.html
https://history-archive.test/maps?page=2
https://m.weatherdaily.test/de/4410/
https://blog.thornton.test/en/81#top
http://city-museum.test/fr/99?utm_source=feed
https://gardening.test/es/7431
https://teachers-forum.test/en/22.html
http://www.oceanscience.test/de/310?page=2&ref=x
https://healthline-news.test/en/5
https://blog.weatherton.test/fr/1288/
http://theatre.test/en/73#top
https://motion.test/en/640
https://www.nationalparks.test/en/12.html
http://thelondon-times.test/de/98?utm_source=feed
https://m.recipes.test/es/31/
https://station.test/en/2018
http://mathematics.test/en/66
https://www.opensource-wiki.test/de/91#top
https://m.tribune.test/fr/3.html
http://the-other-side.test/en/120?page=2
https://bookshop.test/en/55
http://university.test/de/18.html
https://m.theorem.test/en/871/
https://www.railways.test/fr/40?utm_source=feed
http://nation.test/es/14#top
https://thething.test/en/301
http://www.astronomy.test/de/6.html
https://cooking.test/en/77?page=2&ref=x
https://thathouse.test/fr/512/
http://blog.therapists.test/en/9
"""


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host, then a path prefix from its first ``/``; it also fits subdomains."""

    action: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def host_of(url: Column) -> Column:
    """Lower-cased text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The part between the host and ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as struct (pattern, action); null when none does.

    Of two fitting rules of equal length, the one that blocks wins.
    """
    found = F.lit(None).cast("struct<pattern:string,action:string>")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.action == BLOCK)):
        found = F.when(
            rule.fits(host, path), F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.action).alias("action"))
        ).otherwise(found)
    return found


def character_ngrams(text: Column, tag: str, sizes: Sequence[int]) -> Column:
    """All n-grams of ``text`` between an opening and a closing mark, each tagged with its field."""
    marked = F.concat(F.lit("<"), text, F.lit(">"))

    def of_size(whole: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(whole) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(tag), F.substring(whole, i, F.lit(n))))

    return bind(marked, lambda whole: F.concat(*[of_size(whole, n) for n in sizes]))


def url_features(host: Column, path: Column, sizes: Sequence[int] = (3, 4)) -> Column:
    """N-grams of the host's own name and of the path without its digits.

    The public suffix says nothing about a site, so the last label is left out.
    """
    name = F.regexp_replace(host, r"\.[^.]*$", "")
    return F.concat(
        character_ngrams(name, "h", sizes), character_ngrams(F.regexp_replace(path, "[0-9]+", "0"), "p", sizes)
    )


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The example URLs as a table (url, unwanted), unwanted being 0 or 1."""
    rows = [{"url": u, "unwanted": 1} for u in UNWANTED_URLS.split()]
    rows += [{"url": u, "unwanted": 0} for u in ORDINARY_URLS.split()]
    return literal_table(spark, rows, "url string, unwanted int")


def train(labelled: DataFrame, n_features: int = 1 << 14, penalty: float = 0.01, max_rows: int = 100_000) -> PipelineModel:
    """Fit the classifier on a table (url, unwanted).

    At most ``max_rows`` labelled rows are used, the first ones by the hash of
    their URL. Rows without a label are left out. An empty table, or one that
    holds a single label, raises ValueError.
    """
    rows = (
        labelled.where(F.col("unwanted").isNotNull())
        .select("url", F.col("unwanted").cast("double").alias("label"))
        .orderBy(F.xxhash64("url"))
        .limit(max_rows)
        .select("label", url_features(host_of(F.col("url")), path_of(F.col("url"))).alias("ngrams"))
        .repartition(1)
        .cache()
    )
    try:
        if rows.select("label").distinct().count() < 2:
            raise ValueError("training needs wanted and unwanted URLs")
        return Pipeline(
            stages=[
                HashingTF(inputCol="ngrams", outputCol="features", numFeatures=n_features, binary=True),
                LogisticRegression(regParam=penalty, maxIter=40),
            ]
        ).fit(rows)
    finally:
        rows.unpersist()


def judge(
    df: DataFrame, model: PipelineModel, rules: Sequence[UrlRule] = (), url: str = "url", threshold: float = 0.7
) -> DataFrame:
    """Add host, path, rule, verdict and score (the chance that the URL is unwanted) to every row.

    A fitting rule decides; without one, a score of ``threshold`` or more
    blocks. A null URL has an empty host and path and is judged like any
    other. Columns of these five names are replaced, all others stay.
    """
    parsed = packed(df, host=host_of(col(url)), path=path_of(col(url)))
    ready = parsed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "ngrams", url_features(F.col("host"), F.col("path"))
    )
    scored = model.transform(ready).withColumn("score", vector_to_array("probability")[1])
    by_model = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return unpacked(
        scored,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("found.pattern"),
        verdict=F.coalesce(F.col("found.action"), by_model),
        score=F.col("score"),
    )
