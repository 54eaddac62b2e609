"""Personal data in texts: fixed patterns, and further spans that weak labelers and a trained classifier find.

Four patterns with checks of their own give the fixed spans: email addresses, IP
addresses, card numbers and international phone numbers.  Candidates for more
are numbers like cards that fail those checks, local phone numbers, and addresses
written with "(at)".  Four labelers vote on every span, fixed ones included: the pattern's checks, a
gazetteer (domain endings, card issuers, reserved addresses), the words before
the span, and its edges.  A vote is for, against or absent.

Expectation-maximisation estimates from the votes alone how each labeler votes
on personal and on other spans.  It needs only the number of spans per
combination of votes, of which there are a few hundred whatever the size of the corpus.  The
resulting probabilities are the labels on which a naive Bayes classifier is
trained; it sees the shape of a span, the word before it and what follows it, and
decides about the candidates.

Everything runs as built-in Spark expressions.  The texts are read once; what
was found in them is staged.  Places count code points.  Null and empty texts
have no spans; texts are searched whole, in linear time.  Repeated rows get repeated answers, a
null id stays null, and an empty table gives an empty result.  Other columns are
not looked at, whatever their names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.session import stage_table

KINDS = ("email", "ip", "card", "phone")

# A match starts where the one before ended or where a run of its characters begins; elsewhere it could not succeed.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Forms that only the classifier can accept.
WIDER_PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "phone": r"(?<![A-Za-z0-9+.()/-]|[0-9+)]\x20)\(?[0-9]{3,5}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![A-Za-z0-9@]|[\x20.-][0-9])",
}

DOMAIN_ENDINGS = "com org net edu gov info biz io de fr es it uk us ca nl ch at be pl eu jp cn in br ru au".split()
CARD_ISSUERS = "^(4|5[1-5]|2[2-7]|3[4-7]|6011|62|65)"
RESERVED_ADDRESSES = r"^(0|10|127|169\.254|172\.(1[6-9]|2[0-9]|3[01])|192\.168|22[4-9]|2[3-5][0-9])\."
PERSONAL_WORDS = "mail|contact|write|call|phone|tel|mobile|fax|card|visa|credit|debit|pay|address|host|login|client|user"
OTHER_WORDS = "version|release|isbn|issn|invoice|order|section|chapter|build|serial|article|figure|table|page|part"

LABELERS = 4
FEATURE_BUCKETS = 1024
_AT_ONCE = 512


def _luhn(digits: str) -> str:
    """SQL: is the checksum of a string of digits right?"""
    value = f"(ascii(substr({digits}, -i, 1)) - 48)"
    doubled = f"IF(i % 2 = 0, 2 * {value} - IF({value} > 4, 9, 0), {value})"
    return f"aggregate(sequence(1, length({digits})), 0, (s, i) -> s + {doubled}) % 10 = 0"


# What a match must hold besides its pattern; ``d`` are its digits.
CHECKS = {
    "email": "true",
    "ip": r"forall(split(x.hit, '[.]'), n -> length(ltrim('0', n)) <= 3 AND int(right(concat('0', ltrim('0', n)), 3)) <= 255)",
    "card": f"length(d) BETWEEN 16 AND 19 AND {_luhn('d')}",
    "phone": "length(d) BETWEEN 8 AND 15",
}


def _running_totals(found: DataFrame, sizes: str, totals: str) -> DataFrame:
    """Add the running totals of an array; long arrays go in parts, so that the work stays linear."""
    blocks = f"transform(sequence(0, size({sizes}) div {_AT_ONCE}), b -> slice({sizes}, b * {_AT_ONCE} + 1, {_AT_ONCE}))"

    def within(array: str) -> str:
        start = "named_struct('at', 0, 'all', array_remove(array(0), 0))"
        return f"aggregate({array}, {start}, (s, n) -> named_struct('at', s.at + n, 'all', array_append(s.all, s.at + n)), s -> s.all)"

    found = found.withColumn("parts", F.expr(f"transform({blocks}, p -> {within('p')})"))
    before = within("transform(parts, p -> coalesce(try_element_at(p, -1), 0))")
    found = found.withColumn("before_part", F.expr(f"concat(array(0), {before})"))
    joined = "flatten(zip_with(parts, slice(before_part, 1, size(parts)), (p, at) -> transform(p, n -> n + at)))"
    return found.withColumn(totals, F.expr(joined)).drop("parts", "before_part")


def _matches(found: DataFrame, pattern: str, name: str) -> DataFrame:
    """Add the matches of a pattern in ``t``: start, end, hit, and the text before and after."""
    found = found.withColumns({"hits": F.regexp_extract_all("t", F.lit(pattern), F.lit(0)), "gaps": F.split("t", pattern, -1)})
    found = found.withColumn("sizes", F.expr("zip_with(slice(gaps, 1, size(hits)), hits, (g, h) -> length(g) + length(h))"))
    found = _running_totals(found, "sizes", "ends")
    span = (
        "named_struct('start', x.ends - length(x.hits), 'end', x.ends, 'hit', x.hits, "
        "'before', right(x.gaps, 32), 'after', left(x.next, 2))"
    )
    near = "arrays_zip(hits, ends, gaps, next)"
    found = found.withColumns({"next": F.expr("slice(gaps, 2, size(hits))"), "gaps": F.expr("slice(gaps, 1, size(hits))")})
    return found.withColumn(name, F.expr(f"transform({near}, x -> {span})")).drop("hits", "gaps", "next", "sizes", "ends")


def _votes(kind: str) -> list[str]:
    """SQL of the labelers' votes on a span ``x`` with digits ``d`` and ``fixed``: 1 for, -1 against, 0 absent."""
    endings = ", ".join(f"'{e}'" for e in DOMAIN_ENDINGS)
    gazetteer = {
        "email": f"IF(substring_index(lower(x.hit), '.', -1) IN ({endings}), 1, -1)",
        "ip": f"IF(x.hit RLIKE r'{RESERVED_ADDRESSES}', -1, 1)",
        "card": f"IF(d RLIKE '{CARD_ISSUERS}', 1, -1)",
        "phone": "IF(length(d) > 9, 1, 0)",
    }
    words = "regexp_replace(lower(x.before), '[^a-z]+', ' ')"
    context = f"CASE WHEN {words} RLIKE '{OTHER_WORDS}' THEN -1 WHEN {words} RLIKE '{PERSONAL_WORDS}' THEN 1 ELSE 0 END"
    edges = r"IF(x.before RLIKE r'[\w+@/.-]$' OR x.after RLIKE r'^(\w|[@/+-]|[.][0-9])', -1, 1)"
    return [f"IF(fixed, 1, {-1 if kind == 'card' else 0})", gazetteer[kind], context, edges]


def _described(kind: str, array: str, fixed: str) -> str:
    """SQL: the spans of one kind with their votes as one number and the classifier's features."""
    code = str(KINDS.index(kind))
    for vote in _votes(kind):
        code = f"({code}) * 3 + 1 + {vote}"
    shape = "left(regexp_replace(regexp_replace(x.hit, '[A-Za-z]+', 'a'), '[0-9]', '9'), 24)"
    word = "regexp_extract(lower(x.before), '([a-z]+)[^a-z]*$', 1)"
    values = {"shape": shape, "word": word, "after": "left(regexp_replace(x.after, '[A-Za-z]', 'a'), 1)", "kind": "''"}
    features = ", ".join(f"int(pmod(xxhash64('{kind}', '{name}', {v}), {FEATURE_BUCKETS}))" for name, v in values.items())
    digits = "regexp_replace(x.hit, '[^0-9]', '')"
    # Values that later ones need are bound by a transform over one element.
    inner = (
        f"named_struct('kind', {KINDS.index(kind)}, 'start', x.start, 'end', x.end, 'fixed', fixed, "
        f"'votes', {code}, 'features', array({features}))"
    )
    with_fixed = f"transform(array({fixed}), fixed -> {inner})[0]"
    return f"transform({array}, x -> transform(array({digits}), d -> {with_fixed})[0])"


def candidate_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: doc_id and spans (kind, start, end, fixed, votes, features), fixed ones and candidates."""
    found = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    for kind, pattern in PATTERNS.items():
        found = _matches(found, pattern, kind)
    for kind, pattern in WIDER_PATTERNS.items():
        found = _matches(found, pattern, f"wider_{kind}")
    spans = [_described(kind, kind, CHECKS[kind]) for kind in KINDS] + [_described(k, f"wider_{k}", "false") for k in WIDER_PATTERNS]
    found = found.select("doc_id", F.expr(f"concat({', '.join(spans)})").alias("spans"))
    # Of what fails its checks only a free-standing number is a candidate; its edge vote, the last digit of the code, says so.
    card = KINDS.index("card")
    wanted = f"s -> s.fixed OR (s.votes % 3 = 2 AND (s.kind = {card} AND s.end - s.start BETWEEN 13 AND 23 OR s.kind IN (0, 3)))"
    return found.withColumn("spans", F.expr(f"filter(spans, {wanted})"))


def span_probabilities(counts: dict[int, int], rounds: int = 50) -> list[float]:
    """For every combination of votes: the probability that such a span is personal, by expectation-maximisation."""
    size = 3**LABELERS
    votes = [[code // 3**k % 3 for k in range(LABELERS)] for code in range(size)]
    out = []
    for kind in range(len(KINDS)):
        seen = {code: counts.get(kind * size + code, 0) for code in range(size)}
        # The first guess is the majority of the votes cast.
        personal = [1 / (1 + math.exp(-sum(v - 1 for v in votes[code]))) for code in range(size)]
        for _ in range(rounds):
            score = [0.0] * size
            for side, sign in ((lambda p: p, 1), (lambda p: 1 - p, -1)):
                weight = {code: n * side(personal[code]) for code, n in seen.items()}
                total = sum(weight.values())
                for k in range(LABELERS):
                    cast = [1.0, 1.0, 1.0]
                    for code, w in weight.items():
                        cast[votes[code][k]] += w
                    for code in range(size):
                        score[code] += sign * math.log(cast[votes[code][k]] / (total + 3))
                for code in range(size):
                    score[code] += sign * math.log(total + 1)
            personal = [1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in score]
        out += personal
    return out


def train_classifier(spans: DataFrame) -> list[float]:
    """Weight of each feature bucket, learned from spans labelled by their votes; the last one is the bias."""
    each = spans.select(F.explode("spans").alias("s")).select("s.votes", "s.features")
    counts = {r["votes"]: r["n"] for r in each.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    personal = F.get(F.lit(span_probabilities(counts)), F.col("votes"))
    sums = (
        each.select(F.explode("features").alias("f"), personal.alias("p"))
        .groupBy("f").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    )
    yes, no = [1.0] * FEATURE_BUCKETS, [1.0] * FEATURE_BUCKETS
    for row in sums:  # at most FEATURE_BUCKETS rows
        yes[row["f"]] += row["yes"]
        no[row["f"]] += row["no"]
    all_yes, all_no = sum(yes), sum(no)
    return [math.log(y / all_yes) - math.log(n / all_no) for y, n in zip(yes, no)] + [math.log(all_yes / all_no)]


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: doc_id and spans (kind, start, end, fixed), by kind and start."""
    spans = stage_table(candidate_spans(docs, text, doc_id), "personal-data")
    weights = train_classifier(spans)

    def accepted(span: Column) -> Column:
        score = F.aggregate(span["features"], F.lit(weights[-1]), lambda total, f: total + F.get(F.lit(weights[:-1]), f))
        return span["fixed"] | (score > 0)

    def named(span: Column) -> Column:
        kind = F.get(F.lit(list(KINDS)), span["kind"])
        return F.struct(kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["fixed"].alias("fixed"))

    return spans.select("doc_id", F.transform(F.array_sort(F.filter("spans", accepted)), named).alias("spans"))


def personal_data_report(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: the number of fixed spans of each kind, their digest, and all spans as kind:start:end."""

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(docs, text, doc_id).withColumn("fixed", F.filter("spans", lambda s: s["fixed"]))
    return found.select("doc_id", *map(count_of, KINDS), F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("spans").alias("spans"))
