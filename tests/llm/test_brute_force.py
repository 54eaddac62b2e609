"""Text jobs against the plainest way to state their results, on random made-up texts and urls."""

import random
import re
from collections import Counter

from adtally.llm import line_dedup, quality, url_filter

SPACE = "[\x20\x09-\x0d]+"


def _texts(rng, n):
    words = ["a", "bb", "ccc.", "É", "漢字", "#|", "<b>", "x\ty", ""]
    for _ in range(n):
        yield "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\r\n", "  "]) for _ in range(rng.randint(0, 60)))


def test_statistics_equal_their_definitions():
    for text in _texts(random.Random(1), 400):
        words = [w for w in re.split(SPACE, text) if w]
        lines = [line for line in text.split("\n") if re.sub(SPACE, "", line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert quality.text_statistics(text.encode()) == expected


def test_longest_fitting_rule_decides(spark):
    rng = random.Random(2)
    hosts = ["a", "b.a", "c.b.a", "ca", "a.b"]
    rules = {f"{h}/{p}": rng.choice(["allow", "block"]) for h in hosts[:3] for p in ("", "x", "x/y")}
    urls = [f"s://{rng.choice(['', 'z.', 'B.'])}{rng.choice(hosts)}{rng.choice(['', '/', '/x', '/x/yz', '?/x', '/X', '#'])}" for _ in range(300)]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    for row in rows:
        host, path = re.match(r"s://([^/?#]*)([^?#]*)", urls[row.page_id]).groups()
        host = host.lower()
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        assert (row.host, row.path) == (host, path)
        if fits:
            assert len(row.rule) == max(map(len, fits)) and row.rule in fits and row.verdict == rules[row.rule]
        else:
            assert row.rule is None


def test_each_unit_stays_where_it_came_first(spark):
    rng = random.Random(3)
    lines = [f"Line {i} has some words of its own" for i in range(12)] + ["Yes.", "版权所有"]
    common = "This line closes every document"
    texts = ["\n".join([*rng.choices(lines, k=rng.randint(1, 6)), common]) for _ in range(60)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            kept.append("" if line in seen else line)
            seen.add(line)
        expected[i] = "\n".join(kept)
    found = line_dedup.remove_repeated_units(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == expected


def test_no_sentence_is_lost_where_units_overlap(spark):
    rng = random.Random(7)
    sentences = ["Yes.", "No!", "So be it.", "It rains.", "Nobody came to see it.", "The bridge was closed for weeks.", "Why?"]
    texts = ["\n".join(" ".join(rng.choices(sentences, k=rng.randint(1, 5))) for _ in range(rng.randint(1, 4))) for _ in range(80)]
    found = line_dedup.remove_repeated_units(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()

    def first_places(rows):
        places = {}
        for i, text in rows:
            for s in re.findall(r"[^.!?\n]+[.!?]", text):
                places.setdefault(s.strip(), i)
        return places

    kept = sorted((r.doc_id, r.text) for r in found)
    assert first_places(kept) == first_places(enumerate(texts))
    assert sum(len(t) for _, t in kept) < sum(map(len, texts)) / 2
