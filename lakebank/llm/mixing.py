"""Mixing documents so that wanted text supplies a target share of the tokens.

A classifier trained on a labelled table gives every document a probability
for each domain.  The expected tokens of a domain are the documents' tokens
weighted by these probabilities and by the documents' rates: how often each
one enters the mixture.  The wanted domain sets the size of the mixture; the
shares of the others are upper limits, which may stay unfilled.  Projected
gradient descent on the squared distance to these totals fits the rates, which
stay between zero and a maximum.

A round needs one sum per domain over a narrow table.  A document's rate
follows from its probabilities and the sums of earlier rounds, so no state per
document is stored between rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebank.functions.draws import chosen
from lakebank.llm.exact import row_key
from lakebank.session import shared_dir

SAMPLE_DOCUMENTS = 4000
FEATURES = 4096
ROUNDS = 40
TOLERANCE = 0.002

# Share of the training tokens that good text should supply, and the most that poor and toxic text may.
TARGET_SHARES = {"good": 0.90, "poor": 0.09, "toxic": 0.01}


def label_domain() -> Column:
    """Domain of a labelled document: toxic, else good or poor by its quality."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")


def words_of(text: Column) -> Column:
    return F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\v\f\r")), r"\s+")


def train(docs: DataFrame, labels: DataFrame, domains: list[str], id: str = "doc_id", text: str = "text",
          sample_documents: int = SAMPLE_DOCUMENTS) -> PipelineModel | None:
    """Logistic regression on hashed word frequencies, fitted on about ``sample_documents`` rows of (id, domain).

    The sample is chosen by a hash of the id.  A domain supplies as many rows as
    its share of the labels, but at least a tenth of the sample or all that it
    has.  Rows weigh as much as the rows
    that they stand for, so rare domains stay rare.  Without labelled documents of two domains there is no model.
    """
    known = labels.where(F.col("domain").isin(domains)).select(F.col(id).alias("__id"), "domain").dropDuplicates(["__id"])
    total, size = max(1, known.count()), F.count(F.lit(1))
    drawn = F.greatest(size * (sample_documents / total), F.lit(sample_documents / 10))
    sizes = known.groupBy("domain").agg(F.greatest(F.lit(1.0), size / drawn).alias("weight"))
    known = known.join(F.broadcast(sizes), "domain").where(chosen(F.xxhash64("__id"), 1 / F.col("weight")))
    rows = (docs.select(F.col(id).alias("__id"), F.col(text).alias("text")).join(known, "__id")
            .select("domain", "weight", words_of(F.col("text")).alias("words")).persist())
    try:
        found = rows.select("domain").distinct().count()
        if found < 2:
            return None
        stages = [StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"), *_features(),
                  LogisticRegression(featuresCol="unit", weightCol="weight", maxIter=30, regParam=1e-4, family="multinomial")]
        return Pipeline(stages=stages).fit(rows)
    finally:
        rows.unpersist()


def _features() -> list:
    return [HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES),
            Normalizer(inputCol="counts", outputCol="unit")]


def memberships(docs: DataFrame, model: PipelineModel | None, domains: list[str], id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """(id, key, tokens, p): row key, word count and probability of each of ``domains``; all equal without a model."""
    rows = docs.select(F.col(id).alias("id"), row_key(F.col(id), F.col(text)).alias("key"), words_of(F.col(text)).alias("words"))
    tokens = F.when(F.col("words")[0] == "", 0).otherwise(F.size("words")).cast("long").alias("tokens")
    if model is None:
        return rows.select("id", "key", tokens, F.array(*[F.lit(1.0 / len(domains))] * len(domains)).alias("p"))
    place = {name: i for i, name in enumerate(model.stages[0].labels)}
    scored = reduce(lambda df, stage: stage.transform(df), model.stages[1:], rows)
    p = vector_to_array("probability")
    return scored.select("id", "key", tokens, F.array(*[p[place[d]] if d in place else F.lit(0.0) for d in domains]).alias("p"))


def fit_rates(members: DataFrame, shares: list[float], wanted: int, max_rate: float, rounds: int = ROUNDS,
              tolerance: float = TOLERANCE) -> Column:
    """The rate of each row of (tokens, p), as an expression, that keeps the ``wanted`` domain and limits the others.

    The mixture is as large as the wanted domain makes it at its full rate.
    Descends until no other domain exceeds its share of that size by more than
    ``tolerance`` of all tokens, or stops after ``rounds`` at the closest rates
    so far, which happens when the domains can't be told apart well enough.
    """
    k = len(shares)
    spent = lambda rate: members.agg(*[F.sum(F.col("tokens") * F.col("p")[i] * rate) for i in range(k)]).first()
    steps: list[list[float]] = []
    start = F.lit(float(max_rate))
    now = [x or 0.0 for x in spent(start)]
    if not now[wanted]:
        return F.lit(1.0)
    totals = [share * now[wanted] / shares[wanted] for share in shares]
    scale, everything = [max(x, 1.0) for x in now], max(1.0, sum(now))

    def rate_after(steps: list[list[float]]) -> Column:
        if not steps:
            return start
        moves = F.array(*[F.array(*[F.lit(float(x)) for x in s]) for s in steps])
        move = lambda r, s: F.greatest(F.lit(0.0), F.least(F.lit(float(max_rate)), r - sum(
            (F.col("p")[i] * s[i] for i in range(k)), F.lit(0.0))))
        return F.aggregate(moves, start, move)

    best = (float("inf"), 0)
    for n in range(rounds + 1):
        off = [a - b if i == wanted else max(0.0, a - b) for i, (a, b) in enumerate(zip(now, totals))]
        if all(x <= tolerance * everything for x in off):
            return rate_after(steps)
        best = min(best, (max(map(abs, off)) / everything, n))
        if n == rounds:
            break
        steps.append([x / s for x, s in zip(off, scale)])
        now = [x or 0.0 for x in spent(rate_after(steps))]
    return rate_after(steps[:best[1]])


def mixture_rates(docs: DataFrame, labels: DataFrame, shares: dict[str, float], id: str = "doc_id", text: str = "text",
                  wanted: str = "good", max_rate: float = 1.0) -> DataFrame:
    """(id, tokens, membership, rate, copies): how often each document enters the mixture.

    ``labels`` has (id, domain).  The ``wanted`` domain is kept and the others are
    thinned to their shares; one that is rarer than its share stays whole and
    takes nothing from the wanted text.  ``copies`` turns the rate into a whole number:
    its integer part, plus one with the probability of the rest, drawn from a
    hash of the id.

    Null and empty texts have no tokens; they follow their memberships like
    others.  Null ids and repeated rows are kept; rows with the same id and text
    get the same copies.  Without usable labels, or without any of the wanted
    text, all documents keep the rate 1.
    """
    membership = F.map_from_arrays(F.array(*map(F.lit, sorted(shares))), "p").alias("membership")
    return _mixture(docs, labels, shares, id, text, wanted, max_rate).select(
        F.col("id").alias(id), "tokens", membership, "rate", "copies")


def _mixture(docs: DataFrame, labels: DataFrame, shares: dict[str, float], id: str, text: str, wanted: str = "good",
             max_rate: float = 1.0) -> DataFrame:
    """(id, key, tokens, p, rate, copies) for :func:`mixture_rates`; rows without an id draw by their key."""
    domains = sorted(shares)
    shared_dir(docs.sparkSession)
    model = train(docs, labels, domains, id, text)
    members = memberships(docs, model, domains, id, text).checkpoint()
    rate = F.lit(1.0)
    if model is not None:
        rate = fit_rates(members, [shares[d] for d in domains], domains.index(wanted), max_rate)
    lone = F.when(F.col("id").isNull(), F.col("key"))
    draw = F.pmod(F.xxhash64(F.lit("mixture"), "id", lone), F.lit(1 << 30)) / float(1 << 30)
    return members.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def mix(docs: DataFrame, labels: DataFrame, shares: dict[str, float], id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of the mixture, with the columns of ``docs``; each enters at most once.

    Rows are matched by id and text, so texts that share an id, or have none, are judged one by one.
    """
    dropped = _mixture(docs, labels, shares, id, text).where("copies = 0").select(F.col("key").alias("__key")).distinct()
    return docs.withColumn("__key", row_key(F.col(id), F.col(text))).join(dropped, "__key", "left_anti").drop("__key")


def labelled_domains(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, domain) from the table of quality and toxicity labels."""
    return spark.read.parquet(f"{root}/labels.parquet").select("doc_id", label_domain().alias("domain"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often each document enters a training mixture of mostly good text."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mixture_rates(docs, labelled_domains(spark, root), TARGET_SHARES)
