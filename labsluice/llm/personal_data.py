"""Find personal data: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find the base spans, which are always reported. Looser
patterns propose further ones (card numbers with a wrong check digit, phone
numbers without a country code, spelled-out e-mail addresses, IPv6 addresses).
Whether these are personal data is learned without labelled text. Several
labelers vote on every span: its form, its grouping, gazetteers of top-level
domains and number ranges, the words before it, and what it touches.
Expectation-maximisation estimates from the votes how reliable each labeler
is, which gives every combination of votes a probability. A logistic span
classifier is then trained on these probabilities; it also sees the span's
kind and length. Proposals that it scores at one half or more are added.

Texts are searched with DataFrame functions only. Labelers vote in a few
steps, so all spans of a corpus fall into a few thousand classes at most, and
only the class counts reach the fitting.

Defined results for odd input: a null text is empty; a null id is kept as it
is; repeated rows give repeated results; other columns play no part. An empty
table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labsluice.operators.lineage import ScratchArea

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behind keep the search linear in long runs
# of one kind of character; what matches is the same as without them.
_LOCAL = r"A-Za-z0-9._%+-"
BASE = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Cheap tests that every text with a match passes: a part it holds, a pattern it matches.
_HINT = {"email": "@", "ip": ".", "phone": "+"}
_LOOSE = {
    "email": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{1,64}+\s?[(\[]at[)\]]\s?[a-z0-9-]{1,63}+"
             r"(?:\s?[(\[]dot[)\]]\s?[a-z0-9-]{1,63}+){1,5}+",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9+)(-])(?<![0-9+)(-]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
}
_LOOSE_HINT = {"email": r"(?i)[(\[]at[)\]]", "ip": ":", "phone": r"[0-9]{3}[\x20.-][0-9]{4}"}

#: Generic and common country top-level domains.
TOP_LEVEL = ("com", "org", "net", "edu", "gov", "mil", "int", "info", "biz", "io", "de", "fr", "es",
             "it", "nl", "be", "ch", "at", "uk", "ie", "us", "ca", "mx", "br", "ar", "in", "cn", "jp",
             "kr", "au", "nz", "za", "se", "no", "dk", "fi", "pl", "pt", "ru", "eu")
#: First digits of the numbers that card networks issue.
CARD_RANGES = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35|30[0-5]|3[68])"
#: Networks that are private, local or not in use: such an address names no person.
RESERVED_NETWORKS = r"^(0|10|127|22[4-9]|2[34][0-9]|25[0-5])\.|^192\.168\.|^169\.254\."
#: Words that tend to stand before personal data, and before numbers of other kinds.
CUES = r"(mail|contact|write|phone|call|tel|mobile|fax|card|visa|pay|host|address|login)[^a-z]"
COUNTER_CUES = r"(order|invoice|version|isbn|serial|part|article|case|page|build|release)[^a-z]"

CONTEXT = 40                 # characters before a span that labelers look at

_SPAN = "struct<start:int,kind:int,end:int,form:int,text:string,before:string,after:string>"
_SHORTEST = 4                # characters of the shortest span that a pattern finds
_BLOCK = 64                  # numbers added up one by one


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def sums_before(numbers: Column, levels: int = 3) -> Column:
    """For each number of an array, the sum of those before it, in linear time.

    Sums of whole blocks are taken first and added up by the same rule, so each
    number only meets those of its own block.
    """
    def add(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda x, y: x + y)

    def summed(values: Column) -> Column:
        if not levels:
            return F.transform(values, lambda _, i: add(F.slice(values, F.lit(1), i)))
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / _BLOCK).cast("int")),
                             lambda b: add(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK))))
        return _bind(sums_before(blocks, levels - 1), lambda before: F.transform(
            values, lambda _, i: F.get(before, F.floor(i / _BLOCK).cast("int"))
            + add(F.slice(values, i - i % _BLOCK + 1, i % _BLOCK))))

    return _bind(numbers, summed)


def _matches(text: Column, pattern: str, kind: int, strict: int) -> Column:
    """Spans of all matches; places and surroundings follow from what lies between them."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def tail(value: Column) -> Column:
        return F.right(value, F.lit(CONTEXT))

    def spans(pairs: Column) -> Column:
        sizes = F.transform(pairs, lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0)))
        tails = F.transform(pairs, lambda x: tail(F.concat_ws("", tail(x["gap"]), x["hit"])))
        near = CONTEXT // _SHORTEST                  # so many spans and what is between them fill the context

        def span(x: Column, i: Column, at: Column, tails: Column) -> Column:
            start = F.get(at, i) + F.length(x["gap"])
            first = F.greatest(i - near, F.lit(0))
            before = F.concat(F.array_join(F.slice(tails, first + 1, i - first), ""), tail(x["gap"]))
            after = _bind(F.get(pairs, i + 1), lambda y: F.left(F.concat_ws("", y["gap"], y["hit"]), F.lit(1)))
            return F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(x["hit"])).alias("end"),
                            F.lit(strict).alias("form"), x["hit"].alias("text"), tail(before).alias("before"),
                            after.alias("after"))

        found = _bind(sums_before(sizes), lambda at: _bind(tails, lambda tails: F.transform(
            pairs, lambda x, i: span(x, i, at, tails))))
        return F.filter(found, lambda s: s["text"].isNotNull())

    none = F.array().cast(f"array<{_SPAN}>")
    return F.when(text.rlike(pattern), _bind(pairs, spans).cast(f"array<{_SPAN}>")).otherwise(none)


def _overlaps(span: Column, sorted_spans: Column) -> Column:
    """Whether a span overlaps any of some that are in order and don't overlap each other.

    Only the last one that begins before the span's end can; bisection finds it.
    """
    def halve(range_: Column, _: Column) -> Column:
        mid = F.floor((range_["low"] + range_["high"]) / 2).cast("int")
        before = (range_["low"] < range_["high"]) & (F.get(sorted_spans, mid)["start"] < span["end"])
        return F.struct(F.when(before, mid + 1).otherwise(range_["low"]).alias("low"),
                        F.when(before, range_["high"]).otherwise(F.least(mid, range_["high"])).alias("high"))

    whole = F.struct(F.lit(0).alias("low"), F.size(sorted_spans).alias("high"))
    last = F.aggregate(F.sequence(F.lit(1), F.lit(31)), whole, halve, lambda r: r["low"] - 1)
    return F.coalesce(F.get(sorted_spans, last)["end"] > span["start"], F.lit(False))


def _apart(extra: Column, base: Column) -> Column:
    """The spans of ``extra`` that overlap none of ``base``."""
    def without(kind: int, spans: Column) -> Column:
        strict = F.filter(base, lambda s: s["kind"] == kind)
        return _bind(strict, lambda strict: F.filter(spans, lambda s: ~_overlaps(s, strict)))

    for kind in range(len(KINDS)):
        extra = without(kind, extra)
    return extra


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its right Luhn check digit."""
    def add(total, i):
        d = F.substring(digits, -i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _accepts(kind: str, span: Column) -> Column:
    return _valid(kind, span["text"])


def _search(text: Column) -> tuple[Column, Column]:
    """Base spans and further proposals of one text."""
    none = F.array().cast(f"array<{_SPAN}>")

    def hinted(hint, spans):
        return F.when(hint, spans).otherwise(none)

    base, extra = [], []
    for i, kind in enumerate(KINDS):
        spans = _matches(text, BASE[kind], i, 1)
        if kind in _HINT:
            spans = hinted(F.contains(text, F.lit(_HINT[kind])), spans)
        if kind == "card":
            base.append(F.filter(spans, lambda s: luhn(_digits(s["text"]))))
            extra.append(F.transform(F.filter(spans, lambda s: ~luhn(_digits(s["text"]))),
                                     lambda s: s.withField("form", F.lit(0))))
        else:
            base.append(F.filter(spans, partial(_accepts, kind)))
            extra.append(hinted(text.rlike(_LOOSE_HINT[kind]), _matches(text, _LOOSE[kind], i, 0)))
    return F.concat(*base), F.concat(*extra)


def _sign(yes: Column, no: Column) -> Column:
    return F.when(yes, F.lit("+")).when(no, F.lit("-")).otherwise(F.lit("0"))


def _votes(s: Column) -> Column:
    """The span's class: its kind, length and what each labeler says (+, - or 0)."""
    kind, value, digits = s["kind"], s["text"], _digits(s["text"])
    grouped = F.when(kind == 2, value.rlike("^([0-9]+|[0-9]{4}([ -][0-9]{4}){3})$")) \
        .when(kind == 3, value.rlike(r"[0-9]{3}[^0-9]+[0-9]{3,4}")).otherwise(F.lit(True))
    domain = F.lower(F.regexp_extract(value, r"([A-Za-z]+)$", 1))
    listed = F.when(kind == 0, domain.isin(*TOP_LEVEL)).when(kind == 1, ~value.rlike(RESERVED_NETWORKS)) \
        .when(kind == 2, digits.rlike(CARD_RANGES)).otherwise(~digits.rlike("^(.)\\1+$"))
    before = F.lower(s["before"])
    around = F.concat(F.right(F.concat(F.lit(" "), s["before"]), F.lit(1)), F.lit(" "), s["after"])
    alone = ~around.rlike("[A-Za-z0-9]")
    return F.concat(
        kind.cast("string"), F.least(F.floor(F.length(value) / 8), F.lit(4)).cast("string"),
        _sign(s["form"] == 1, F.lit(False)), _sign(grouped, ~grouped), _sign(listed, ~listed),
        _sign(before.rlike(CUES), before.rlike(COUNTER_CUES)), _sign(alone, ~alone))


def reliabilities(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability of personal data for each class of votes, by expectation-maximisation.

    Labelers are taken as independent given the truth. The first guess is the
    balance of the votes; ``rounds`` bounds the refinement, which is settled
    long before.
    """
    votes = {c: c[2:] for c in counts}
    truth = {c: 1 / (1 + math.exp(v.count("-") - v.count("+"))) for c, v in votes.items()}
    for _ in range(rounds):
        total = sum(counts.values())
        prior = (sum(counts[c] * truth[c] for c in counts) + 1) / (total + 2)
        tables = []
        for i in range(len(next(iter(votes.values()), ""))):
            says = {(v, y): 1.0 for v in "+-0" for y in (0, 1)}
            for c, v in votes.items():
                says[v[i], 1] += counts[c] * truth[c]
                says[v[i], 0] += counts[c] * (1 - truth[c])
            sums = [sum(says[v, y] for v in "+-0") for y in (0, 1)]
            tables.append({k: x / sums[k[1]] for k, x in says.items()})
        for c, v in votes.items():
            odds = math.log(prior / (1 - prior)) + sum(
                math.log(t[x, 1] / t[x, 0]) for t, x in zip(tables, v))
            truth[c] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return truth


def _features(c: str) -> list[str]:
    return ["1", f"k{c[0]}", f"l{c[1]}", *[f"{i}{v}" for i, v in enumerate(c[2:])]]


def train_classifier(counts: dict[str, int], truth: dict[str, float],
                     steps: int = 400) -> dict[str, float]:
    """Score of each class by a logistic model fitted to the estimated probabilities."""
    weight: dict[str, float] = {}
    total = sum(counts.values()) or 1
    score = dict.fromkeys(counts, 0.5)
    for _ in range(steps):
        slope: dict[str, float] = {}
        for c, n in counts.items():
            for f in _features(c):
                slope[f] = slope.get(f, 0.0) + n / total * (truth[c] - score[c])
        for f, g in slope.items():
            weight[f] = weight.get(f, 0.0) + g
        for c in counts:
            score[c] = 1 / (1 + math.exp(-sum(weight[f] for f in _features(c))))
    return score


def find_spans(docs: DataFrame, scratch: ScratchArea) -> DataFrame:
    """``doc_id, base, spans``: arrays of ``(start, kind, end)``, in that order, end exclusive.

    ``kind`` is an index into ``KINDS``; offsets count code points.
    """
    text = F.coalesce("text", F.lit(""))
    base, extra = _search(text)
    found = docs.select("doc_id", base.alias("base"), extra.alias("extra"))
    def judged(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
            _votes(s).alias("votes")))

    found = scratch.materialize(
        found.withColumn("extra", _apart(F.col("extra"), F.col("base")))
        .select("doc_id", judged(F.col("base")).alias("base"), judged(F.col("extra")).alias("extra")),
        "spans")
    classes = (found.select(F.explode(F.concat("base", "extra")).alias("s"))
               .groupBy("s.votes").count().collect())            # a few thousand at most
    counts = {r["votes"]: r["count"] for r in sorted(classes)}
    score = train_classifier(counts, reliabilities(counts))
    accepted = [c for c, p in score.items() if p >= 0.5]
    added = F.filter("extra", lambda s: s["votes"].isin(accepted) if accepted else F.lit(False))

    def places(spans: Column) -> Column:
        return F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))

    return found.select("doc_id", places(F.col("base")).alias("base"),
                        places(F.concat("base", added)).alias("spans"))


def describe(spans: Column, kinds: Sequence[str] = KINDS) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
