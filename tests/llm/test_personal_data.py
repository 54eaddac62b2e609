"""Personal data against plain Python patterns; every address and number here is made up for the test."""

import hashlib
import random
import re

from adtally.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    if kind == "ip":
        return all(int(n) <= 255 for n in hit.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(n // 10 + n % 10 for n in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _spans(text):
    return [
        f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text or "") if _valid(kind, m[0])
    ]


def _texts():
    rng = random.Random(5)
    pieces = [
        "ann.lee@mail.example.com", "a@b.com_c@d.org", "x@y", "1.2.3.4.5", "300.1.1.1", "010.0.0.255", "99999999999.1.1.1", "4111 1111 1111 1111",
        "4111-1111-1111-1112", "4111111111111111", "+1 (401) 555-1234", "+49 30 1234567", "+1 2", "word", "Größe", "漢字😀", "12", "+", "@", ".", "",
    ]
    yield from ("", None, "@", "4111111111111111", "x" * 10_000, "7 " * 50_000, "1.1.1.1 " * 5000, "a.b" * 3000 + "@")
    for _ in range(200):
        yield "".join(rng.choice(pieces) + rng.choice([" ", "", ", ", "\n", "."]) for _ in range(rng.randint(1, 25)))


def test_fixed_spans_equal_plain_patterns(spark):
    texts = dict(enumerate(_texts()))
    docs = spark.createDataFrame([(i, t, "s", "k") for i, t in texts.items()], "doc_id bigint, text string, spans string, kind string")
    for row in personal_data.personal_data_report(docs).collect():
        expected = _spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), (texts[row.doc_id], row.spans, expected)
        assert [row[f"n_{k}"] for k in PLAIN] == [sum(s.startswith(k) for s in expected) for k in PLAIN]
        assert set(expected) <= set(filter(None, row.spans.split(",")))
    assert personal_data.personal_data_report(docs.limit(0)).count() == 0


def test_classifier_adds_forms_that_the_labelers_support(spark):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        number = f"{rng.randint(200, 999)} 555 {rng.randint(1000, 9999)}"
        rows.append((i, rng.choice([f"please call +1 {number} now", f"contact user{i}@mail.example.com today", f"order number {i}"])))
    rows += [(1000, "please write to ann.lee (at) mail.example.com today"), (1001, "call 401 555 1234 now"), (1002, "no data here")]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [(s.kind, s.start, s.end, s.fixed) for s in found[1000]] == [("email", 16, 45, False)]
    assert [(s.kind, s.fixed) for s in found[1001]] == [("phone", False)]
    assert found[1002] == []
    assert max(len(spans) for spans in found.values()) == 1
    assert all(s.fixed for i, spans in found.items() if i < 300 for s in spans)


def test_votes_separate_two_groups():
    agree, against = 3**4 - 1, 0
    chances = personal_data.span_probabilities({agree: 500, against: 300, agree - 2: 20})
    assert chances[agree] > 0.99 and chances[against] < 0.01 and chances[agree - 2] > 0.5
