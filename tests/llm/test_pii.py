import re

from pyspark.sql import functions as F

from fieldpulse.llm import pii
from fieldpulse.llm.pii import redact, with_personal_data


def _luhn(digits):
    pairs = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(p - 9 * (p > 9) for p in pairs) % 10 == 0


def _base(text):
    """The fixed kinds by plain patterns, one kind after the other."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, p, ok in rules for m in re.finditer(p, text or "") if ok(m[0])]


#: All data in these texts is made up for the test.
TEXTS = [
    None, "", "nothing here", "é😀 a.b@c.de, x@y.z.w_q@r.st a@b@c.d @x.y a@b", "1.2.3.4.5.6.7.8 256.1.1.1 010.20.30.255.",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 or 4111111111111111", "call +1 (988) 555-2485. or +49 30 1234 5678 9012 3456 or ++12",
    "9" * 30000, "1-" * 20000 + "1", "a" * 50000 + "@b.c", "x.y" * 9000, "+1 " + "(2) " * 5000, "mail a@b.c " * 300,
    'é token = "1beb58b8af68854f0e01b4ad40cdbb6ae7f57801" end', "password=b7db7aa4a5fcc78305 x", "see part-2024-of-the-series now",
    "user1234567890@mail.example.com",
]


def test_fixed_kinds_and_learned_credentials(spark):
    texts = TEXTS + [f'word secret: "{i:08d}abcdef{i * 7919:08x}" and report-{i}-of-the-year' for i in range(40)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    for r in with_personal_data(docs).withColumn("clean", redact(F.col("text"), F.col("spans"))).collect():
        spans = [tuple(s) for s in r.spans]
        assert [s for s in spans if s[0] != "credential"] == _base(r.text), r.text[:80]
        found = [r.text[a:b] for kind, a, b in spans if kind == "credential"]
        named = re.findall(r"(?:token|password|secret)\W+(\w+)", r.text or "")
        assert found == named
        if not spans:
            assert r.clean == r.text
        if r.doc_id == 14:
            assert r.clean == "password=<credential> x"
        if r.doc_id == 5:
            assert r.clean == "<card> and 4111-1111-1111-1112 or <card>"


def test_credentials_of_any_characters(spark):
    # All credentials here are made up for the test.
    signed = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.c2lnbmF0dXJlLW1hZGUtdXA"
    cases = [
        ("password = hunter", "hunter"), ("Password: p@ss;w0rd!, then", "p@ss;w0rd!"), ("pwd=a.b-c/d.", "a.b-c/d"),
        ('{"db_password": "correct horse battery", "n": 1}', "correct horse battery"), (f"token={signed} x", signed),
        (f"Authorization: Bearer {signed}.", signed), ("userToken='x y' z", "x y"), ('secret: "a\\"b" c', 'a\\"b'),
        ("the monkey: banana", None), ("password = ", None), ('password = ""', None), ("see www.example.com for the key", None),
    ]
    tokens = [(f'word token = "{i * 7919:040x}" and report-{i}-of-the-year', f"{i * 7919:040x}") for i in range(1000, 1200)]
    for texts in (cases, cases + tokens):
        found = with_personal_data(spark.createDataFrame(texts, "text string, credential string")).collect()
        got = {r.text: [r.text[s.start : s.end] for s in r.spans if s.kind == "credential"] for r in found}
        assert got == {text: [credential] if credential else [] for text, credential in texts}


def test_common_forms_do_not_hide_rare_ones():
    # Thousands of long tokens, and a short value that both the word before it and the signs call a credential.
    long = {"shape": 1, "listed": 1, "signs": 1, "size": 5, "digits": 2, "joined": 0, "count": 50_000}
    short = {"shape": -1, "listed": 1, "signs": 1, "size": 0, "digits": 0, "joined": 1, "count": 1}
    prose = {"shape": 0, "listed": 0, "signs": 0, "size": 2, "digits": 1, "joined": 1, "count": 1}
    for n in (0, 1, 100, 1_000_000):
        weights = pii._learn([long, short, prose | {"count": n}] if n else [long, short])

        def score(row):
            form = sum(weights[name, row[name]] for name in pii.FORM)
            return weights["", 0] + weights["listed", row["listed"]] + weights["signs", row["signs"]] + max(-2, min(2, form))

        assert score(long) > 0 and score(short) > 0
        assert not n or score(prose) < 0


def test_an_empty_table_gives_no_rows(spark):
    assert with_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
