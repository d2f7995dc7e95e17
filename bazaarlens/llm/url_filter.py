"""Block unwanted web pages by their addresses.

Rules for hosts and paths decide first, the longest rule that fits winning. Any
other address is judged by a logistic regression on hashed character n-grams of
its host and path, trained from a small table of labelled addresses. Everything
runs as DataFrame expressions and Spark's own feature hashing and regression.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (rule, verdict); a rule is a host, which covers its subdomains, and the start of a path.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))

#: Words typical of the hosts of unwanted sites, and of ordinary ones.
UNWANTED = ("adult bets bingo bonus cams cash casino cheap clickbait crack diet dating escort fake free-money gamble "
            "hack hookup hot-girls jackpot keygen lottery loan naked nude payday pills poker porn prize replica "
            "seo-links sexy singles slots spam spyware torrent track-ads viagra warez win xxx").split()
ORDINARY = ("academy archive art books bank bakery blogger city clinic college cooking council daily economy energy "
            "film forum garden gazette health history hotel journal kitchen law library magazine maps market museum "
            "music nature news observer parish photo physics poetry radio recipes review school science").split()
SUBDOMAINS = ("", "www.", "blog.", "m.", "shop.", "en.")
ENDINGS = (".example.org", ".example.net", ".example.com", ".org", ".info")
PATHS = ("/en/12", "/de/7.html", "/fr/431/", "/es/", "/", "")


def labelled_addresses(spark: SparkSession, neighbours: tuple[int, ...] = (0, 1, 5, 11, 17)) -> DataFrame:
    """A training table: ``site`` (the name without subdomain and ending), host, path and label (1.0: unwanted).

    A site's name is one word or two of the same kind. Subdomains, endings and paths take
    turns alike for both kinds, so they tell nothing about the label.
    """
    rows = []
    for words, label in ((UNWANTED, 1.0), (ORDINARY, 0.0)):
        for i, word in enumerate(words):
            for turn, step in enumerate(neighbours):
                site = word if step == 0 else f"{word}-{words[(i + step) % len(words)]}"
                at = i + turn
                rows += [(site, SUBDOMAINS[(at + k) % 6] + site + ENDINGS[(at + k) % 5], PATHS[(at + k) % 6], label)
                         for k in range(3)]
    return spark.createDataFrame(rows, "site string, host string, path string, label double")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that covers a host and path, else null."""
    fits = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        covered = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith(slash + start)
        fits = F.when(covered, rule).otherwise(fits)
    return fits


def with_grams(urls: DataFrame, sizes: tuple[int, ...] = (3, 4)) -> DataFrame:
    """Add ``grams``: the character n-grams of ``^host$`` and of the path, marked apart."""
    def grams(value: Column, n: int, mark: str) -> Column:
        last = F.greatest(F.char_length(value) - n + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last),
                           lambda i: F.concat(F.lit(mark), F.substring(value, i, F.lit(n))))

    host, path = F.concat(F.lit("^"), "host", F.lit("$")), F.concat("path", F.lit("$"))
    return urls.withColumn("grams", F.concat(
        *[grams(host, n, "h:") for n in sizes], *[grams(path, n, "p:") for n in sizes]))


def train(labelled: DataFrame, buckets: int = 1 << 14, penalty: float = 0.01) -> PipelineModel:
    """Fit the regression on a small table with the columns host, path and label."""
    return Pipeline(stages=[
        HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(regParam=penalty, maxIter=50),
    ]).fit(with_grams(labelled))


def judge(urls: DataFrame, model: PipelineModel, url: str = "url", rules=RULES) -> DataFrame:
    """Add host, path, rule, score (of being unwanted) and verdict to a table of addresses.

    A null address, or one without ``://``, has an empty host and path; it is
    judged like any other. Columns with the names of the added ones are replaced.
    """
    parts = urls.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    ruled = with_grams(parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    clean = ruled.drop("features", "rawPrediction", "probability", "prediction")
    verdicts = F.create_map(*[F.lit(x) for pair in rules for x in pair])
    scored = model.transform(clean).withColumn("score", vector_to_array("probability")[1])
    by_model = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce(verdicts[F.col("rule")], by_model)) \
        .drop("grams", "features", "rawPrediction", "probability", "prediction")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    return judge(pages, train(labelled_addresses(spark))).select(
        "page_id", "host", "path", "rule", "verdict", "score")
