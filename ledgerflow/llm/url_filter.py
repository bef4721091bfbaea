"""Decide from a url alone whether a page is worth fetching.

Rules come first: a list of hosts and path beginnings to allow or block. The
rest is judged by a logistic regression on hashed character n-grams of host and
path, trained from a small labelled table. Everything is built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import corpus

Rule = tuple[str, str, str]  # verdict, host, beginning of the path

RULES: list[Rule] = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

# Words of host names and paths that sell, advertise, gamble, deceive or show adult content.
UNWANTED = """adult porn xxx sex nude escort cams hookup casino poker slots roulette jackpot bets betting bingo
lottery gamble pills pharma viagra cialis steroids weightloss replica payday loans quickcash spam linkfarm backlinks
clickbait ads adserver advert track tracker popunder banner affiliate malware warez crack keygen torrent phishing
prize winner giveaway free-money free-spins win-big cheap-meds cheap-watches spam-mail seo-farm ad-click""".split()
# Words of host names and paths that inform, teach, serve the public or are plain names.
WANTED = """news library museum university school college academy recipes garden weather health hospital science
physics history geology travel hiking cycling music theatre cinema gallery painting poetry books journal archive wiki
docs manual forum council parliament court station harbour bridge river mountain valley forest meadow island village
castle market bakery kitchen workshop studio theory thesis reader writer singer teacher farmer miller baker weaver
another together weather-report northern southern eastern western winter summer anderson henderson thornton ashton
hartley sherman tiernan heaton norton easton antonio lorenzo bernard moreau schneider fischer castillo""".split()
# Where such words stand in a host name: alone, with a second word, below a common subdomain.
HOSTS = ["{}.example.com", "www.{}.example.net", "m.{}-online.example.org", "blog.my-{}.example.com"]
# Where words or page numbers stand in a path.
PATHS = ["/{}", "/en/{}.html", "/fr/{}/", "/es/{}"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without a ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    Of equally long rules the one with the longer host wins, then the earlier one.
    """
    found = F.lit(None)
    for verdict, rule_host, rule_path in sorted(reversed(rules), key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def ngrams(host: Column, path: Column) -> Column:
    """Runs of 3 to 5 characters of the host and of 3 of the path, told apart by a first letter."""

    def runs(text: Column, size: int, kind: str) -> Column:
        chars = F.split(text, "")
        return F.transform(chars, lambda _, i: F.concat(F.lit(kind), F.array_join(F.slice(chars, i + 1, size), "")))

    return F.concat(*[runs(F.concat(F.lit("."), host), size, "h") for size in (3, 4, 5)], runs(path, 3, "p"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small training table: host, path and label (1: block).

    Every word stands in hosts and, below hosts with a wanted word, in paths, so an
    unwanted word in either part gives a url away. The same hosts with page
    numbers for a path show that neither they nor numbers do.
    """
    words = F.posexplode(F.concat(*[
        F.transform(F.array(*map(F.lit, names)), lambda w: F.struct(w.alias("word"), F.lit(label).alias("label")))
        for names, label in ((WANTED, 0.0), (UNWANTED, 1.0))
    ]))
    word, wanted = F.col("w.word"), F.array(*map(F.lit, WANTED))
    put = lambda form, text: F.replace(F.lit(form), F.lit("{}"), text)
    row = lambda host, path, label: F.struct(host.alias("host"), path.alias("path"), label.alias("label"))
    urls = []
    for k, (host, path) in enumerate(zip(HOSTS, PATHS)):
        n = F.col("i") * len(HOSTS) + k
        plain, number = F.get(wanted, n % len(WANTED)), (n * 37 % 1000).cast("string")
        urls += [row(put(host, word), p, F.col("w.label")) for p in (F.lit("/"), put(path, plain))]
        urls += [row(put(host, plain), put(path, word), F.col("w.label"))]
        urls += [row(put(host, plain), put(p, number), F.lit(0.0)) for p in PATHS]
    rows = spark.range(1, numPartitions=1).select(words.alias("i", "w"))
    return rows.select(F.inline(F.array(*urls)))


def judge(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add host, path, rule, verdict and score to rows with ``page_id`` and ``url``.

    ``labelled`` holds host, path and label (1.0: block). Verdict is the rule's,
    else "block" where the score is 0.5 or more. A url that is null or has no
    ``://`` has an empty host and path and is judged by the model like any other.
    Repeated rows are judged each; other columns are ignored.
    """
    features = lambda df: df.withColumn("grams", ngrams(F.col("host"), F.col("path")))
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 18, binary=True),
        LogisticRegression(regParam=0.01, labelCol="label"),
    ]).fit(features(labelled))
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    scored = model.transform(features(split.withColumn("found", match_rule(F.col("host"), F.col("path"), rules))))
    score = vector_to_array("probability")[1]
    return scored.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
        score.alias("score"),
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the url of every page."""
    return judge(corpus.pages(spark, folder), labelled_urls(spark))
