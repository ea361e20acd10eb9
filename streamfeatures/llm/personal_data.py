"""Personal data and secrets in texts, by patterns and weak supervision.

Email addresses, IP addresses, card and phone numbers follow fixed patterns
with checks. Secrets such as access tokens have no such pattern: long mixed
tokens, with parts joined by dots, and values that follow the name of a secret
are candidates, and several labelers vote on each - a regular
expression, a gazetteer of names that precede secrets, and the text around.
Expectation-maximisation estimates how reliable each labeler is from how their
votes agree over the whole corpus, and a span classifier trained on the
resulting probabilities takes the decision. Only DataFrame operations touch
the texts; the driver sees one row for each pattern of votes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.sources.tables import read_table

#: Kinds in the order in which spans are listed. Possessive quantifiers and the
#: conditions at the start keep matching linear; they change no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
SECRET = "secret"
#: Names that stand before secrets in settings and code.
SECRET_NAMES = ["token", "secret", "password", "passwd", "apikey", "api_key", "access_key", "bearer", "credential"]
NAME = "(?i:" + "|".join(SECRET_NAMES) + ")"
#: The value of a name: all between quotes, or up to a space or separator.
VALUE = r"""(?:(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|[^\s"',;&<>]*[^\s"',;&<>.:])"""
#: Without = or : before it, a value has a digit, as other words after a name are prose.
NAMED = (
    rf"""(?<=[\s:="'])(?:(?<={NAME}["']?\s{{0,4}}[:=]\s{{0,4}}["']?)|(?<={NAME}\s{{1,4}}["']?)(?=[^\s"',;&<>]*[0-9]))"""
    rf"(?!{NAME}\b){VALUE}"
)
LONG_TOKEN = r"(?<![A-Za-z0-9_/+.-])(?=[A-Za-z0-9_/+.-]*[0-9])(?=[A-Za-z0-9_/+.-]*[A-Za-z])(?>[A-Za-z0-9_/+.-]{15,}[A-Za-z0-9_/+-])(?!@[A-Za-z0-9])"
CANDIDATE = f"{NAMED}|{LONG_TOKEN}"
SPANS = "array<struct<start:int,end:int,match:string,before:string>>"
GROUP_SPANS = 64
SHORT_CHARS = 16
CONTEXT_CHARS = 24
LABELERS = ["encoded", "named", "assigned", "mixed"]
#: Labelers that judge how a token looks; they have no opinion on short values.
ABSTAIN_IF_SHORT = {"encoded", "mixed"}
FEATURES = [*LABELERS, "long", "short"]
Votes = tuple[bool | None, ...]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def grouped(items: Column, size: int) -> Column:
    """An array cut into arrays of at most ``size`` items, the last one shorter."""
    return let(items, lambda all: F.transform(F.sequence(F.lit(1), F.greatest(F.size(all), F.lit(1)), F.lit(size)), lambda at: F.slice(all, at, size)))


def _joined(parts: Column) -> Column:
    """Neighbouring parts of a text as one: their length, and their spans moved to their places."""

    def moved(span: Column, by: Column) -> Column:
        return F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["match"].alias("match"), span["before"].alias("before"))

    return F.aggregate(
        parts,
        F.struct(F.lit(0).alias("length"), F.array().cast(f"array<{SPANS}>").alias("spans")),
        lambda done, part: F.struct(
            (done["length"] + part["length"]).alias("length"),
            F.array_append(done["spans"], F.transform(part["spans"], lambda s: moved(s, done["length"]))).alias("spans"),
        ),
        lambda done: F.struct(done["length"].alias("length"), F.flatten(done["spans"]).alias("spans")),
    )


def spans(text: Column, pattern: str, valid: Callable[[Column], Column] = lambda match: F.lit(True), start_context: int = 0) -> Column:
    """All valid matches of a pattern in code points: start, end, match, and text before.

    Appending to an array copies it, so spans are first gathered in small
    groups: the time grows with the number of matches, not with its square.
    """
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pieces = F.arrays_zip(gaps.alias("gap"), matches.alias("match"))

    def part(piece: Column) -> Column:
        start, end = F.length(piece["gap"]), F.length(piece["gap"]) + F.length(piece["match"])
        before = F.right(piece["gap"], F.lit(start_context))
        span = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match"), before.alias("before"))
        return F.struct(end.alias("length"), F.when(valid(piece["match"]), F.array(span)).otherwise(_none()).alias("spans"))

    parts = F.transform(F.filter(pieces, lambda piece: piece["match"].isNotNull()), part)
    for _ in range(2):
        parts = F.transform(grouped(parts, GROUP_SPANS), _joined)
    return _joined(parts)["spans"]


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "ip":
        small = lambda part: F.regexp_replace(part, "^0+", "").rlike(r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z")
        return F.forall(F.split(match, r"\."), small)
    return F.lit(True)


def _none() -> Column:
    return F.array().cast(SPANS)


def base_spans(text: Column, kind: str) -> Column:
    """Checked matches of one of the fixed kinds; failing ones are dropped."""
    possible = text.contains(SIGNS[kind]) & text.rlike("[0-9]") if kind != "email" else text.contains("@")
    return F.when(possible, spans(text, PATTERNS[kind], lambda match: _valid(kind, match))).otherwise(_none())


def candidates(text: Column) -> Column:
    """Long tokens and named values that may be secrets, with the text before."""
    return F.when(text.rlike(f"[0-9]|{NAME}"), spans(text, CANDIDATE, start_context=CONTEXT_CHARS)).otherwise(_none())


def _features(candidate: Column) -> dict[str, Column]:
    """The labelers' votes on a candidate, and what only the classifier looks at."""
    match, before = candidate["match"], F.lower(candidate["before"])
    digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
    return {
        "encoded": match.rlike(r"(?:^|\.)(?:[0-9a-fA-F]{24,}|[A-Za-z0-9+/_-]{32,})(?:\.|\z)"),
        "named": before.rlike("(?:" + "|".join(SECRET_NAMES) + r")[^a-z0-9]*\z"),
        "assigned": before.rlike(r"[=:]\s*[\"']?\z"),
        "mixed": (5 * digits >= F.length(match)) & (5 * digits <= 4 * F.length(match)),
        "long": F.length(match) >= 32,
        "short": F.length(match) < SHORT_CHARS,
    }


def labeler_votes(features: tuple[bool, ...]) -> Votes:
    """The labelers' part of a pattern of FEATURES, None for those that abstain."""
    short = features[FEATURES.index("short")]
    return tuple(None if short and name in ABSTAIN_IF_SHORT else vote for name, vote in zip(LABELERS, features))


def labeler_reliability(votes: dict[Votes, int], rounds: int = 50) -> dict[Votes, float]:
    """Probability of a secret for each pattern of votes, by expectation-maximisation.

    Labelers err independently given the truth; one that abstains (None) changes
    nothing. Estimation starts from the majority; one pseudo-count for each side
    keeps rates off 0 and 1.
    """
    chance = {v: (0.5 + v.count(True)) / (1 + len(v) - v.count(None)) for v in votes}
    for _ in range(rounds):
        yes, no = sum(n * chance[v] for v, n in votes.items()), sum(n * (1 - chance[v]) for v, n in votes.items())
        hit, false = [], []
        for i in range(len(LABELERS)):
            cast = [(v[i], n * chance[v], n * (1 - chance[v])) for v, n in votes.items() if v[i] is not None]
            hit.append((1 + sum(y for vote, y, _ in cast if vote)) / (2 + sum(y for _, y, _ in cast)))
            false.append((1 + sum(x for vote, _, x in cast if vote)) / (2 + sum(x for _, _, x in cast)))
        for v in votes:
            odds = math.log((1 + yes) / (1 + no))
            odds += sum(math.log(h / f) if vote else math.log((1 - h) / (1 - f)) for vote, h, f in zip(v, hit, false) if vote is not None)
            chance[v] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return chance


def train_span_classifier(rows: dict[tuple[bool, ...], int], rounds: int = 400) -> list[float]:
    """Logistic-regression weights (the bias last) for FEATURES, from counted patterns."""
    votes: dict[Votes, int] = {}
    for features, n in rows.items():
        votes[labeler_votes(features)] = votes.get(labeler_votes(features), 0) + n
    target, total = labeler_reliability(votes), max(1, sum(rows.values()))
    weights = [0.0] * len(FEATURES) + [-0.5]
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for features, n in rows.items():
            x = [float(f) for f in features] + [1.0]
            error = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x)))) - target[labeler_votes(features)]
            slope = [s + n / total * error * v for s, v in zip(slope, x)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def learn_secrets(docs: DataFrame, text_column: str = "text") -> list[float]:
    """Train the span classifier on the candidates of all documents.

    A corpus without candidates gives a classifier that accepts nothing.
    """
    found = docs.select(F.explode(candidates(F.coalesce(F.col(text_column), F.lit("")))).alias("found"))
    features = [c.alias(name) for name, c in _features(F.col("found")).items()]
    counted = found.select(*features).groupBy(*FEATURES).count().collect()
    return train_span_classifier({tuple(bool(r[f]) for f in FEATURES): r["count"] for r in counted})


def secret_spans(text: Column, weights: list[float]) -> Column:
    """Candidates that the trained classifier takes for secrets."""

    def accepted(candidate: Column) -> Column:
        parts = [F.when(c, F.lit(w)).otherwise(0.0) for c, w in zip(_features(candidate).values(), weights)]
        return reduce(lambda a, b: a + b, parts, F.lit(weights[-1])) > 0

    return F.filter(candidates(text), accepted)


def personal_spans(docs: DataFrame, text_column: str = "text", weights: list[float] | None = None) -> DataFrame:
    """Add the column ``personal`` to a packed copy of ``docs``.

    Returns ``row`` (a struct of all input columns, so that no name can clash),
    ``text`` (null as empty) and ``personal``: for each kind an array of spans in
    code points, end exclusive, in order of appearance.
    """
    weights = weights or learn_secrets(docs, text_column)
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    kinds = {kind: base_spans(F.col("text"), kind) for kind in PATTERNS} | {SECRET: secret_spans(F.col("text"), weights)}
    return packed.select("row", "text", F.struct(*[c.alias(k) for k, c in kinds.items()]).alias("personal"))


def redacted(text: Column, personal: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping ones by the first."""
    def marked(kind: str) -> Column:
        mark = F.lit(f"[{kind.upper()}]").alias("mark")
        return F.transform(personal[kind], lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), mark))

    def rewritten(group: Column, done: Column) -> Column:
        """The text from where ``done`` ends to the end of a group's spans."""
        return let(
            text.substr(done["at"] + 1, F.greatest(F.array_max(group["end"]) - done["at"], F.lit(0))),
            lambda part: F.aggregate(
                group,
                F.struct(F.lit("").alias("out"), done["at"].alias("at")),
                lambda d, s: F.struct(
                    F.when(s["start"] < d["at"], d["out"])
                    .otherwise(F.concat(d["out"], part.substr(d["at"] - done["at"] + 1, s["start"] - d["at"]), s["mark"]))
                    .alias("out"),
                    F.greatest(d["at"], s["end"]).alias("at"),
                ),
                lambda d: d["out"],
            ),
        )

    kinds = [*PATTERNS, SECRET]
    done = F.aggregate(
        grouped(F.array_sort(F.concat(*map(marked, kinds))), GROUP_SPANS),
        F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).alias("at")),
        lambda d, group: F.struct(
            F.array_append(d["out"], rewritten(group, d)).alias("out"), F.greatest(d["at"], F.array_max(group["end"])).alias("at")
        ),
        lambda d: F.concat(F.array_join(d["out"], ""), text.substr(d["at"] + 1, F.length(text))),
    )
    return F.when(reduce(lambda a, b: a + b, [F.size(personal[k]) for k in kinds]) > 0, done).otherwise(text)


def redact_documents(docs: DataFrame, text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """All rows of ``docs`` with personal data and secrets replaced by their kind.

    Only the text changes, and the column with its length if there is one. Null
    texts stay null.
    """
    new = F.when(F.col("row")[text_column].isNotNull(), redacted(F.col("text"), F.col("personal")))
    clean = personal_spans(docs, text_column).select("row", new.alias("new"))
    changed = {text_column: F.col("new"), length_column: F.length("new").cast("long")}
    return clean.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with counts and positions of the personal data in it."""
    found = personal_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(kind: str) -> Column:
        place = lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string"))
        return F.transform(F.col("personal")[kind], place)

    base = F.array_join(F.concat(*map(listed, PATTERNS)), ",")
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        *[F.size(F.col("personal")[k]).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(base, 256).alias("base_sha256"),
        F.array_join(F.concat(*map(listed, [*PATTERNS, SECRET])), ",").alias("spans"),
    )
