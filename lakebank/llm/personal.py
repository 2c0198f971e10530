"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns give the *base* spans.  Other spellings, such as ``name [at]
host [dot] org`` or a phone number without a country code, are less certain,
so three labelers vote on each candidate: its format, a gazetteer of endings
and prefixes, and the words before it.  Each may abstain.  Expectation
maximisation estimates from all candidates, base spans included, how far each
labeler can be trusted.  A logistic regression learns from the resulting
probabilities and decides which further spans are kept.

Everything runs as Spark expressions.  The driver only sees how often each
combination of votes and traits occurs, of which there are a few hundred
whatever the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebank.session import run_dir

KINDS = ("email", "ip", "card", "phone")

# Each pattern finds the longest matches from left to right.  Looking behind keeps a long run of
# letters or digits from being tried again at every one of its characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Further spellings: addresses with words for signs, eight groups of hexadecimal digits, and grouped digits.
VARIANTS = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(] ?dot ?[\])] ?)[A-Za-z0-9-]++)++",
    r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    r"(?<![0-9A-Za-z_.,+/=-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]{1,2}[0-9]{2,8}){1,5}+(?![ ./-]{0,2}[0-9(]|[A-Za-z_@])",
)
CANDIDATE = "|".join([*PATTERNS.values(), *VARIANTS])

BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
ADDRESS = rf"^(?:{BYTE}\.){{3}}{BYTE}$"
LOCAL_PHONE = r"^(?:\(?[2-9][0-9]{2}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}|\(?0[1-9][0-9]{0,4}\)?(?:[ ./-]{1,2}[0-9]{2,8}){1,5})$"

# Common ends of host names, first digits of card issuers, and signs that begin a dialled number.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|eu|de|at|ch|fr|be|es|pt|it|nl|uk|ie|br|mx|ar|cl|co|ca|us|au|in|jp|cn|pl|se|no|dk|fi)$",
    "ip": r"^(?:[1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\.|:",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+|\(|0)",
}
# Words before personal data, and before numbers of other kinds, in English, German, French and Spanish.
CUES = (r"(?i)\b(?:e-?mail|mail|contact|kontakt|correo|courriel|write to|phone|tel|telefon|téléphone|teléfono|call|mobile|handy|"
        r"móvil|fax|whatsapp|card|visa|mastercard|karte|carte|tarjeta|ip|client|host)\b")
OTHER_NUMBERS = (r"(?i)\b(?:isbn|issn|doi|version|order|invoice|serial|article|part|bestellung|rechnung|commande|facture|pedido|"
                 r"factura|token|password|total|id|no|nr|núm)\b")

CONTEXT_CHARACTERS = 40
STEP = 256
VOTES = ("format", "gazetteer", "context")
ROUNDS = 50


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside other functions."""
    return F.transform(F.array(value), body)[0]


def sums_before(sizes: Column) -> Column:
    """For each number, the sum of all before it; sums of whole steps keep long arrays cheap."""
    add = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, b: a + b)
    steps = F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / STEP).cast("int")), lambda s: add(F.slice(sizes, s * STEP + 1, F.lit(STEP))))
    place = lambda i: F.floor(i / STEP).cast("int")
    return with_value(steps, lambda whole: F.transform(sizes, lambda _, i: add(F.slice(whole, F.lit(1), place(i))) + add(
        F.slice(sizes, place(i) * STEP + 1, i % STEP))))


def find_all(text: Column, pattern: str) -> Column:
    """An array of (start, end, body, before) for all matches; places count characters from 0."""
    def spans(bodies: Column) -> Column:
        def cut(gaps: Column) -> Column:
            sizes = F.zip_with(F.slice(gaps, F.lit(1), F.size(bodies)), bodies, lambda g, b: F.length(g) + F.length(b))
            return with_value(sizes, lambda s: with_value(sums_before(s), lambda done: F.transform(bodies, lambda b, i: F.struct(
                (done[i] + s[i] - F.length(b)).alias("start"), (done[i] + s[i]).alias("end"), b.alias("body"),
                F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before")))))
        return F.when(F.size(bodies) > 0, with_value(F.split(text, pattern, -1), cut))

    nothing = F.array().cast("array<struct<start: bigint, end: bigint, body: string, before: string>>")
    return F.coalesce(with_value(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans), nothing)


def digits(body: Column) -> Column:
    return F.regexp_replace(body, "[^0-9]", "")


# Which matches of the base patterns are kept.
WELL_FORMED = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: match["body"].rlike(ADDRESS),
    "card": lambda match: F.call_function("luhn_check", digits(match["body"])),
    "phone": lambda match: F.length(digits(match["body"])).between(9, 15),
}


def places(matches: Column, kind: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), kind.alias("kind"), m["end"].alias("end")))


def of_kind(spans: Column, kind: int) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def base_spans(text: Column) -> Column:
    """An array of (start, kind, end) in order, with the place of each kind in :data:`KINDS`."""
    return F.array_sort(F.concat(*[places(F.filter(find_all(text, PATTERNS[kind]), WELL_FORMED[kind]), F.lit(i))
                                   for i, kind in enumerate(KINDS)]))


def by_kind(kind: Column, choices: Sequence[Column]) -> Column:
    out = F.when(kind == 0, choices[0])
    for i, choice in enumerate(choices[1:], 1):
        out = out.when(kind == i, choice)
    return out


def judged(match: Column) -> Column:
    """A candidate with its kind, votes (1, 0 or null) and traits."""
    body, before = match["body"], match["before"]

    def votes(kind: Column) -> Column:
        plain = body.rlike("|".join(PATTERNS.values()))
        number = F.length(digits(body))
        form = by_kind(kind, [
            F.lit(True), ~plain | body.rlike(ADDRESS), F.call_function("luhn_check", digits(body)) & number.between(12, 19),
            F.when(plain, number.between(9, 15)).otherwise(body.rlike(LOCAL_PHONE) & number.between(9, 12))])
        known = by_kind(kind, [body.rlike(GAZETTEER[k]) for k in KINDS])
        # A number that begins like no other may still be a phone number.
        known = F.when(known | (kind != KINDS.index("phone")), known)
        context = F.when(before.rlike(OTHER_NUMBERS), False).when(before.rlike(CUES), True)
        return F.struct(match["start"].alias("start"), match["end"].alias("end"), kind.alias("kind"),
                        form.cast("int").alias("format"), known.cast("int").alias("gazetteer"), context.cast("int").alias("context"),
                        body.rlike("[ ()/.-]").cast("int").alias("grouped"), (~plain).cast("int").alias("variant"))

    kind = (F.when(body.rlike(r"@|[\[(] ?at ?[\])]"), 0).when(body.contains(":") | body.rlike("^" + PATTERNS["ip"] + "$"), 1)
            .when(body.startswith("+") | (F.length(digits(body)) < 12), 3).otherwise(2))
    return with_value(kind, votes)


def trust(evidence: list[dict]) -> tuple[dict[tuple[str, int], float], dict[tuple[int, int], float]]:
    """How much each vote speaks for personal data, and how likely it is before any vote (both as log odds).

    ``evidence`` counts the candidates (``n``) for each combination of kind,
    variant and votes.  Labelers start, and without evidence stay, right in
    four of five cases.
    """
    right = {(v, truth): 0.8 for v in VOTES for truth in (0, 1)}
    prior = {(r["kind"], r["variant"]): 0.5 for r in evidence}

    def odds() -> tuple[dict, dict]:
        speaks = {(v, 1): math.log(right[v, 1] / (1 - right[v, 0])) for v in VOTES} | {
            (v, 0): math.log((1 - right[v, 1]) / right[v, 0]) for v in VOTES}
        return speaks, {g: math.log(p / (1 - p)) for g, p in prior.items()}

    for _ in range(ROUNDS):
        speaks, before = odds()
        hits, all_votes = {k: 8.0 for k in right}, {k: 10.0 for k in right}
        personal, size = {g: 5.0 for g in prior}, {g: 10.0 for g in prior}
        for r in evidence:
            group = r["kind"], r["variant"]
            p = 1 / (1 + math.exp(-before[group] - sum(speaks[v, r[v]] for v in VOTES if r[v] is not None)))
            personal[group] += p * r["n"]
            size[group] += r["n"]
            for v in VOTES:
                for truth, share in ((1, p), (0, 1 - p)):
                    if r[v] is not None:
                        hits[v, truth] += share * r["n"] * (r[v] == truth)
                        all_votes[v, truth] += share * r["n"]
        right = {k: min(max(hits[k] / all_votes[k], 0.5), 0.999) for k in right}
        prior = {g: min(max(personal[g] / size[g], 0.001), 0.999) for g in prior}
    return odds()


def traits(row: Callable[[str], Column]) -> dict[str, Column]:
    """What the classifier knows about a candidate, as numbers."""
    kinds = {f"is_{k}": (row("kind") == i) for i, k in enumerate(KINDS)}
    votes = {f"{v}_{x}": row(v).eqNullSafe(F.lit(x)) for v in VOTES for x in (0, 1)}
    return {k: c.cast("double") for k, c in (kinds | votes | {t: row(t) for t in ("grouped", "variant")}).items()}


def train(candidates: DataFrame) -> Callable[[Column], Column]:
    """A test for candidates, learned from all of them."""
    groups = ["kind", "variant", *VOTES, "grouped"]
    evidence = candidates.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
    # A few hundred combinations at most.
    seen = [r.asDict() for r in evidence.collect()]
    if not seen:
        return lambda candidate: F.lit(False)
    speaks, before = trust(seen)
    odds = F.lit(0.0)
    for (kind, variant), weight in before.items():
        odds = odds + F.when((F.col("kind") == kind) & (F.col("variant") == variant), weight).otherwise(0.0)
    for (vote, value), weight in speaks.items():
        odds = odds + F.when(F.col(vote) == value, weight).otherwise(0.0)
    known = traits(F.col)
    labelled = evidence.withColumn("p", 1 / (1 + F.exp(-odds))).select(
        "n", "p", *[c.alias(k) for k, c in known.items()], F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label"))
    labelled = labelled.withColumn("weight", F.col("n") * F.when(F.col("label") == 1, F.col("p")).otherwise(1 - F.col("p")))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False).fit(
        VectorAssembler(inputCols=list(known), outputCol="features").transform(labelled))
    weights = [float(w) for w in model.coefficients]

    def accept(candidate: Column) -> Column:
        score = F.lit(float(model.intercept))
        for w, value in zip(weights, traits(lambda name: candidate[name]).values()):
            score = score + w * value
        return score > 0

    return accept


def spell(spans: Column) -> Column:
    """``kind:start:end`` of all spans, separated by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, base, added) for every row of ``docs``: arrays of (start, kind, end), kinds numbered as in :data:`KINDS`.

    ``base`` holds what the strict patterns find, ``added`` what the labelers
    agree on besides; an added span never overlaps a base span.

    Null texts are empty and have no spans.  Null ids and repeated rows are
    kept.  Other columns are ignored.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "personal")
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows.select("id", base_spans(F.col("text")).alias("base"),
                F.transform(find_all(F.col("text"), CANDIDATE), judged).alias("candidates")).write.parquet(path)
    found = spark.read.parquet(path)
    accept = train(found.select(F.inline("candidates")))
    added = F.filter("candidates", lambda c: (c["variant"] == 1) & accept(c))
    return found.select(F.col("id").alias(id), "base", F.transform(added, lambda c: F.struct(
        c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end"))).alias("added"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data each document of the documents table holds, and where."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(
        "doc_id", *[F.size(of_kind(F.col("base"), i)).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(spell(F.col("base")), 256).alias("base_sha256"),
        spell(F.array_sort(F.concat("base", "added"))).alias("spans"))
