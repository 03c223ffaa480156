"""Finds personal data and credentials in text, and replaces them.

Four kinds follow from fixed patterns: e-mail and IP addresses, card and phone numbers.
Credentials have no fixed form. Candidates are long runs of letters and digits, tokens of several parts joined by
dots, and whatever is assigned to a word that names a credential. Three labelers vote on each: one looks at its
shape, one looks the word before it up in a list, one looks at the signs around it. Expectation-maximisation
estimates from their agreement how far each can be trusted, and so how likely each candidate is a
credential. A naive Bayes classifier learned from these probabilities decides.

Texts are read by Spark's own functions only. The driver sees one row per combination of
votes and features, a few hundred at most.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In each pattern what repeats last does so possessively. It matches as much as it would
#: otherwise, without running deep on long digit strings. Matches start where a run starts.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words that name a credential.
CREDENTIAL_WORDS = (
    "password passwd passphrase pwd pass secret token key apikey api_key access_key secret_key "
    "auth auth_token access_token credential credentials pin login bearer"
).split()
#: A word of the list and the sign that assigns a value to it. It may end a longer name, as in `db_password` and `userToken`.
ASSIGNED = (
    r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:" + "|".join(CREDENTIAL_WORDS) + r")[\"']?[ \t]{0,3}[=:]{1,2}>?[ \t]{0,3}"
)
#: The whole value: up to the closing quote, or else to the next white space without the sentence's own signs.
VALUE = (
    r"(?<=[=:>][ \t]{0,3}[\"']?)(?:"
    rf"(?<={ASSIGNED}\")[^\"\\\r\n]*+(?:\\.[^\"\\\r\n]*+)*+(?=\")(?<!{ASSIGNED}\")"
    rf"|(?<={ASSIGNED}')[^'\\\r\n]*+(?:\\.[^'\\\r\n]*+)*+(?=')(?<!{ASSIGNED}')"
    rf"|(?<={ASSIGNED}[\"']?)(?![\s\"'=:>])(?:[^\s.,;]++|[.,;]++(?!\s|\z))++)"
)
#: A run of at least ten letters, digits and joining signs with both letters and digits in it.
RUN = (
    r"(?<![A-Za-z0-9_+/.@-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])"
    r"[A-Za-z0-9_+/-]{10,}+(?!@|\.[A-Za-z0-9])"
)
#: Parts joined by dots, one of the first three being at least 16 long with digits and letters of both cases.
DOTTED = (
    r"(?<![A-Za-z0-9_+/.@-])(?=(?:[A-Za-z0-9_-]{1,15}\.){0,2}"
    r"(?=[A-Za-z_-]*+[0-9])(?=[A-Z0-9_-]*+[a-z])(?=[a-z0-9_-]*+[A-Z])[A-Za-z0-9_-]{16})"
    r"[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++)++(?!@)"
)
CANDIDATE = f"{VALUE}|{DOTTED}|{RUN}"
#: Signed tokens start with two JSON objects in base 64, or one and an encrypted key. Nothing else looks like them.
SIGNED_TOKEN = r"^eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"
VOTES = ("shape", "listed", "signs")
FEATURES = ("listed", "signs", "size", "digits", "joined")
#: How a candidate is written. However rare its form among the credentials found, that moves the log odds by no more than
#: the limit, so it can't outweigh two labelers that agree.
FORM = ("size", "digits", "joined")
FORM_LIMIT = 2.0
#: What is assumed of each labeler before its votes are counted: of ten votes nine are right.
RIGHT, WRONG = 9.0, 1.0


def redact(text: Column, spans: Column) -> Column:
    """Replaces each span by its kind in angle brackets; of overlapping spans the first names it."""
    done = F.aggregate(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"]))),
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda a, s: F.when(
            s["start"] >= a["at"],
            F.struct(
                F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("<"), s["kind"], F.lit(">")).alias("out"),
                s["end"].alias("at"),
            ),
        ).otherwise(F.struct(a["out"].alias("out"), F.greatest(a["at"], s["end"]).alias("at"))),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Adds `spans`, an array of `(kind, start, end)` in code points, to documents with a `text`.

    Spans are ordered by kind (e-mail, ip, card, phone, credential), then start. `end` is exclusive.
    Spans of one kind do not overlap; those of different kinds may. Null and empty texts have none.
    All rows and other columns stay as they are; a column named `spans` is replaced. What counts as a
    credential is learned from all documents given.
    """
    weights = _learn(_combinations(docs))
    text = F.coalesce("text", F.lit(""))
    kinds = [_kept(kind, _matches(text, pattern)) for kind, pattern in PATTERNS.items()]
    credentials = F.filter(_matches(text, CANDIDATE), lambda m: (_score(m, weights) > 0) | m["found"].rlike(SIGNED_TOKEN))
    return docs.withColumn("spans", F.concat(*kinds, _named("credential", credentials)))


def _matches(text: Column, pattern: str) -> Column:
    """All matches as `(start, end, found, before)`; `before` is the text since the last match.

    The parts between matches and the matches alternate, so their lengths add up to the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string,before:string>>").alias("all"))

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["before"])
        end = start + F.length(x["found"])
        one = F.struct(start.alias("start"), end.alias("end"), x["found"].alias("found"), F.right(x["before"], F.lit(40)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(a["all"], one).alias("all"))

    def placed(matches: Column) -> Column:
        pairs = F.arrays_zip(matches.alias("found"), F.slice(F.split(text, pattern, -1), 1, F.size(matches)).alias("before"))
        pairs = F.transform(pairs, lambda x: F.struct(x["found"].alias("found"), x["before"].alias("before")))
        return F.when(F.size(matches) > 0, F.aggregate(pairs, first, step, lambda a: a["all"])).otherwise(first["all"])

    # `transform` over a one-element array gives the matches a name, so they are found once.
    return F.transform(F.array(found), placed)[0]


def _kept(kind: str, matches: Column) -> Column:
    """Drops matches whose numbers cannot be right."""

    def digits(m: Column) -> Column:
        return F.regexp_replace(m["found"], "[^0-9]", "")

    tests = {
        "ip": lambda m: F.forall(F.split(m["found"], r"\."), lambda part: part.cast("double") <= 255),
        "card": lambda m: F.length(digits(m)).between(13, 19) & F.call_function("luhn_check", digits(m)),
        "phone": lambda m: F.length(digits(m)).between(9, 15),
    }
    return _named(kind, F.filter(matches, tests[kind]) if kind in tests else matches)


def _named(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def _described(m: Column) -> dict[str, Column]:
    """Votes of the labelers (1 yes, 0 no, -1 no opinion) and features of a candidate."""
    found, n = m["found"], F.length(m["found"])
    word = F.lower(F.regexp_extract(m["before"], r"([A-Za-z_]+)[^A-Za-z_]*$", 1))
    digits = F.length(F.regexp_replace(found, "[^0-9]", ""))
    return {
        "shape": F.when(found.rlike("^(?:[0-9a-f]{16,}|[0-9A-F]{16,}|(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9]{16,})$"), 1)
        .when(found.rlike("^[A-Za-z0-9_+/-]*[/-][A-Za-z0-9_+/-]*$"), 0)
        .otherwise(-1),
        "listed": F.when(word.isin(CREDENTIAL_WORDS) | m["before"].rlike(ASSIGNED + r"[\"']?$"), 1).otherwise(0),
        "signs": F.when(m["before"].rlike(r"[=:]\s*[\"']?$"), 1).otherwise(0),
        "size": F.least(F.lit(8), F.floor(n / 8)).cast("int"),
        "digits": F.floor(4 * digits / n).cast("int"),
        "joined": found.rlike("[_+/-]").cast("int"),
    }


def _combinations(docs: DataFrame) -> list[dict]:
    """How many candidates of all documents have each combination of votes and features."""
    found = docs.select(F.explode(_matches(F.coalesce("text", F.lit("")), CANDIDATE)).alias("m"))
    described = found.select(*(c.alias(name) for name, c in _described(F.col("m")).items()))
    return [row.asDict() for row in described.groupBy(*described.columns).count().collect()]


def _learn(rows: list[dict], rounds: int = 50) -> dict[tuple[str, int], float]:
    """Weights of the classifier: the log odds that each value of each feature adds.

    Starts from the share of yes votes. Each round estimates how often every labeler gives every
    vote on credentials and on other candidates, then how likely each combination is a credential.
    """
    likely = [sum(r[v] == 1 for v in VOTES) / len(VOTES) for r in rows]
    for _ in range(rounds):
        odds = _log_odds(rows, likely, VOTES)
        likely = [1 / (1 + math.exp(-max(-30.0, min(30.0, _total(odds, r, VOTES))))) for r in rows]
    return _log_odds(rows, likely, FEATURES)


def _log_odds(rows: list[dict], likely: list[float], names: tuple[str, ...]) -> dict[tuple[str, int], float]:
    """Smoothed log odds of each value; the key `("", 0)` holds those of a candidate as such."""
    yes, no = defaultdict(float), defaultdict(float)
    for row, p in zip(rows, likely):
        for key in [("", 0), *((name, row[name]) for name in names)]:
            yes[key] += p * row["count"]
            no[key] += (1 - p) * row["count"]
    whole = math.log((yes["", 0] + RIGHT + WRONG) / (no["", 0] + RIGHT + WRONG))
    odds = {}
    for name, value in yes:
        votes = name in VOTES and value >= 0
        expected = (RIGHT, WRONG) if votes and value else (WRONG, RIGHT) if votes else (1.0, 1.0)
        odds[name, value] = math.log((yes[name, value] + expected[0]) / (no[name, value] + expected[1])) - whole
    return odds | {("", 0): math.log((yes["", 0] + 1) / (no["", 0] + 1))}


def _total(odds: dict[tuple[str, int], float], row: dict, names: tuple[str, ...]) -> float:
    return odds["", 0] + sum(odds[name, row[name]] for name in names)


def _score(m: Column, weights: dict[tuple[str, int], float]) -> Column:
    described = _described(m)

    def total(names: list[str]) -> Column:
        found = F.lit(0.0)
        for name in names:
            for value, weight in sorted((value, weight) for (key, value), weight in weights.items() if key == name):
                found = found + F.when(described[name] == value, weight).otherwise(0.0)
        return found

    form = F.greatest(F.lit(-FORM_LIMIT), F.least(F.lit(FORM_LIMIT), total(FORM)))
    return weights.get(("", 0), -1.0) + total([name for name in FEATURES if name not in FORM]) + form
