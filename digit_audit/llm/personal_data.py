"""Personal data in texts: patterns propose spans, weak labelers vote on them, a classifier decides.

E-mail addresses, IP addresses, card and international phone numbers are always
reported when their pattern and digits are right.  Other spans only may be personal:
numbers written like national phone or identity numbers, e-mail addresses spelled out
with "(at)", names after a title.  Four labelers vote on every span, for, against or
not at all: its shape, a gazetteer, the words before it, and the character after it.
None is always right.  Expectation-maximisation estimates from their agreement over the
whole corpus how far to trust each, and so how likely every span is personal.  A naive
Bayes classifier learns from these estimates and from how the span is written; it
decides which of the uncertain spans are reported.

Everything runs as Spark SQL functions.  Texts are read once; the later steps read spans.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digit_audit.llm.shared import stored, text_or_empty

# In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "id", "name")
LABELERS = ("shape", "gazetteer", "context", "next")
EM_ROUNDS = 15

# Possessive quantifiers and looking behind keep the search linear on endless runs of letters or digits.
LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
NUMBER = r"(?<![0-9A-Za-z.,_@+(-])[+(]{0,2}[0-9](?:[ ().-]{0,3}[0-9]){6,}+"
AT, DOT = r" ?[\[({] ?(?:at|AT) ?[\])}] ?", r"(?: ?[\[({] ?(?:dot|DOT) ?[\])}] ?|\.)"
MASKED_EMAIL = rf"(?<!{LOCAL}){LOCAL}++{AT}[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)++"
TITLED_NAME = r"\b(?:Mr|Mrs|Ms|Dr|Prof)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?"

# Numbers of national phones (3-3-4 digits) and of identity cards (3-2-4), and what is a date or an amount instead.
NATIONAL_PHONE = r"^\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}$"
IDENTITY = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"
DATE_OR_AMOUNT = r"^(?:(?:19|20)[0-9]{2}[ .-].*|[0-9]{1,2}[ .-][0-9]{1,2}[ .-](?:19|20)[0-9]{2}.*|[0-9]+\.[0-9]+)$"
# Endings of domain names.
DOMAINS = r"(?i)\W(?:com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu|ch|at|us|ca|au|in|jp|cn|br)$"
# First names that are common in several countries.
FIRST_NAMES = (
    "Anna Maria Peter Thomas Michael John David Daniel Laura Julia Sarah Paul Martin James Robert Elena Carlos "
    "Sofia Lucas Marie Jean Pierre Hans Karl Eva Emma Mary Linda Mark Alexander"
).split()
# Words before a span that tell of personal data, and of other numbers.
PERSONAL_CUE = r"(?i)\b(?:phone|tel|telephone|call|fax|mobile|cell|e-?mail|contact|write|reach|text|ssn|social security|card|ip|name|dear|signed|regards)\b[^0-9A-Za-z]*(?:[A-Za-z]+[^0-9A-Za-z]+){0,2}$"
OTHER_CUE = r"(?i)(?:\b(?:isbn|issn|doi|version|order|invoice|page|item|sku|part|model|serial|figure|table|chapter|lot|no|nr|ref)\b[^0-9A-Za-z]*|[#$€£§] ?)$"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def running_sums(numbers: Column) -> Column:
    """The sums of the first, the first two, ... numbers of an array of longs.

    Appending copies an array, so sums are built within blocks first.
    """
    block = 512

    def append(sums: Column, x: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + x))

    start = F.array(F.lit(0).cast("long"))
    firsts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(block))
    blocks = F.transform(firsts, lambda i: F.aggregate(F.slice(numbers, i, block), start, append))

    def joined(parts: Column) -> Column:
        before = F.aggregate(parts, start, lambda sums, p: append(sums, F.element_at(p, -1)))
        return _let(before, lambda b: F.flatten(F.transform(parts, lambda p, i: F.transform(F.slice(p, 2, block), lambda x: x + b[i]))))

    return _let(blocks, joined)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: ``start, end, value`` and up to 40 characters ``before``, one ``after``.

    Places count code points.  They follow from the lengths of the matches and of the pieces between them.
    """
    both = F.struct(F.split(text, pattern, -1).alias("pieces"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))

    def placed(x: Column) -> Column:
        steps = F.transform(x["values"], lambda v, i: (F.length(x["pieces"][i]) + F.length(v)).cast("long"))
        return _let(
            running_sums(steps),
            lambda ends: F.transform(
                x["values"],
                lambda v, i: F.struct(
                    (ends[i] - F.length(v)).alias("start"),
                    ends[i].alias("end"),
                    v.alias("value"),
                    F.right(x["pieces"][i], F.lit(40)).alias("before"),
                    F.left(x["pieces"][i + 1], F.lit(1)).alias("after"),
                ),
            ),
        )

    return _let(both, placed)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit at the end is right: every second digit from the right counts double."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when(i % 2 == 0, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _is_card(value: Column) -> Column:
    return _let(digits_of(value), lambda d: F.when(F.length(d).between(16, 19), passes_luhn(d)).otherwise(False))


def _vote(yes: Column, no: Column | None = None) -> Column:
    against = F.lit(0) if no is None else F.when(no, -1).otherwise(0)
    return F.when(yes, 1).otherwise(against).cast("int")


def _candidate(group: str, kind: Column, m: Column, shape: Column, gazetteer: Column) -> Column:
    """A match with its four votes and how it is written."""
    size = F.length(digits_of(m["value"]))
    written = F.array(
        F.lit(f"group {group}"),
        F.concat(F.lit("digits "), F.least(size, F.lit(20)).cast("string")),
        F.concat(F.lit("separated "), m["value"].rlike("[ ().-]").cast("string")),
        F.concat(F.lit("line start "), (F.length(m["before"]) == 0).cast("string")),
    )
    return F.struct(
        F.lit(group).alias("group"),
        kind.alias("kind"),
        m["start"].alias("start"),
        m["end"].alias("end"),
        shape.alias("shape"),
        gazetteer.alias("gazetteer"),
        _vote(m["before"].rlike(PERSONAL_CUE), m["before"].rlike(OTHER_CUE)).alias("context"),
        _vote(F.lit(False), m["after"].rlike(r"[\p{L}0-9%/=_]")).alias("next"),
        written.alias("written"),
    )


def _certain(text: Column) -> Column:
    """The spans that are always reported."""

    def found(kind: str, hint: Column, pattern: str, valid: Callable[[Column], Column], gazetteer: Callable[[Column], Column]) -> Column:
        kept = F.filter(matches(text, pattern), lambda m: valid(m["value"]))
        spans = F.transform(kept, lambda m: _candidate(kind, F.lit(KINDS.index(kind)), m, F.lit(1), gazetteer(m["value"])))
        return F.when(hint, spans)

    return _together(
        found("email", text.contains("@"), EMAIL, lambda v: F.lit(True), lambda v: _vote(v.rlike(DOMAINS))),
        found("ip", text.rlike(r"[0-9]\.[0-9]"), IP, _is_ip, lambda v: _vote(F.lit(False), v.rlike(r"^(?:0|10|127|192\.168)\."))),
        found("card", text.rlike("[0-9][ -]?[0-9][ -]?[0-9]"), CARD, _is_card, lambda v: _vote(v.rlike("^[3-6]"), ~v.rlike("^[3-6]"))),
        found("phone", text.contains("+"), PHONE, lambda v: F.length(digits_of(v)).between(8, 15), lambda v: _vote(v.rlike(r"^\+[1-9]"), v.rlike(r"^\+0"))),
    )


def _uncertain(text: Column) -> Column:
    """Spans that may be personal data; none overlaps a certain one."""
    phone, identity, email, name = (F.lit(KINDS.index(k)) for k in ("phone", "id", "email", "name"))
    free = F.filter(
        matches(text, NUMBER),
        lambda m: F.length(digits_of(m["value"])).between(7, 15) & ~m["value"].startswith("+") & ~m["value"].rlike(IP) & ~m["after"].rlike("[A-Za-z0-9@_+]"),
    )
    numbers = F.transform(
        free,
        lambda m: _candidate(
            "number",
            F.when(m["value"].rlike(IDENTITY), identity).otherwise(phone),
            m,
            _vote(m["value"].rlike(NATIONAL_PHONE) | m["value"].rlike(IDENTITY), m["value"].rlike(DATE_OR_AMOUNT)),
            _vote(m["value"].rlike(r"^\(?0[1-9]"), m["value"].rlike("^(?:19|20)[0-9]{2}")),
        ),
    )
    masked = F.transform(
        matches(text, MASKED_EMAIL),
        lambda m: _candidate("masked email", email, m, F.lit(1), _vote(m["value"].rlike(DOMAINS), ~m["value"].rlike(DOMAINS))),
    )
    names = F.transform(
        matches(text, TITLED_NAME),
        lambda m: _candidate("name", name, m, F.lit(1), _vote(m["value"].rlike(rf" (?:{'|'.join(FIRST_NAMES)})\b"))),
    )
    return _together(
        F.when(text.rlike(r"[0-9][ ().-]{0,3}[0-9][ ().-]{0,3}[0-9][ ().-]{0,3}[0-9]"), numbers),
        F.when(text.rlike(AT), masked),
        F.when(text.rlike(r"\b(?:Mr|Mrs|Ms|Dr|Prof)\.? \p{Lu}"), names),
    )


def _together(*spans: Column) -> Column:
    return F.flatten(F.filter(F.array(*spans), lambda s: s.isNotNull()))


def _log_odds(groups: dict[str, float], trust: dict[str, tuple[float, float]]) -> Column:
    """How likely the votes make a span personal, from each group's share and each labeler's ``yes`` rates."""
    odds = F.lit(0.0)
    for group, share in groups.items():
        odds = odds + F.when(F.col("group") == group, math.log(share / (1 - share))).otherwise(0.0)
    for labeler, (right, wrong) in trust.items():
        yes, no = math.log(right / wrong), math.log((1 - right) / (1 - wrong))
        odds = odds + F.when(F.col(labeler) == 1, yes).when(F.col(labeler) == -1, no).otherwise(0.0)
    return odds


def estimate_trust(spans: DataFrame) -> Column:
    """The probability that a span is personal, by expectation-maximisation over all spans' votes.

    Spans with equal votes count together, so each round reads a few hundred rows.
    Before any data, labelers are taken to be right four times in five, and uncertain
    groups to be personal once in five.
    """
    votes = stored(spans.groupBy("group", *LABELERS).count())
    start = {"email": 0.9, "ip": 0.9, "card": 0.9, "phone": 0.9, "number": 0.2, "masked email": 0.2, "name": 0.2}
    groups, trust = dict(start), {x: (0.8, 0.2) for x in LABELERS}
    for _ in range(EM_ROUNDS):
        personal = 1 / (1 + F.exp(-_log_odds(groups, trust)))
        weighed = votes.select("*", (F.col("count") * personal).alias("is"), (F.col("count") * (1 - personal)).alias("is_not"))
        sums = {}
        for group in groups:
            for side in ("is", "is_not"):
                sums[group, side] = F.sum(F.when(F.col("group") == group, F.col(side)))
        for labeler in trust:
            for side in ("is", "is_not"):
                sums[labeler, side, "yes"] = F.sum(F.when(F.col(labeler) == 1, F.col(side)))
                sums[labeler, side, "no"] = F.sum(F.when(F.col(labeler) == -1, F.col(side)))
        found = dict(zip(sums, (x or 0.0 for x in weighed.agg(*[c.alias(f"s{i}") for i, c in enumerate(sums.values())]).first())))
        # The first assumptions weigh as much as ten spans.
        groups = {g: (10 * start[g] + found[g, "is"]) / (10 + found[g, "is"] + found[g, "is_not"]) for g in groups}
        trust = {
            x: tuple(
                (10 * before + found[x, side, "yes"]) / (10 + found[x, side, "yes"] + found[x, side, "no"])
                for side, before in (("is", 0.8), ("is_not", 0.2))
            )
            for x in trust
        }
    return 1 / (1 + F.exp(-_log_odds(groups, trust)))


def _features(span: Callable[[str], Column]) -> Column:
    votes = [F.concat(F.lit(f"{x} "), span(x).cast("string")) for x in LABELERS]
    return F.concat(span("written"), F.array(*votes))


def train_classifier(spans: DataFrame, personal: Column) -> dict[str, float]:
    """Weights of a naive Bayes classifier for each feature of a span; under ``""`` that of every span.

    ``personal`` is the estimated probability for each of ``spans``.  Features seen
    rarely count little.
    """
    features = F.explode(F.concat(_features(F.col), F.array(F.lit(""))))
    seen = spans.select(features.alias("feature"), personal.alias("personal"))
    sums = {r[0]: (r[1], r[2]) for r in seen.groupBy("feature").agg(F.sum("personal"), F.sum(1 - F.col("personal"))).collect()}
    total = sums.pop("", (0.0, 0.0))
    weights = {"": math.log((total[0] + 1) / (total[1] + 1))}
    for feature, found in sums.items():
        usual = 2 * sum(found) / sum(total)
        right, wrong = ((x + usual) / (t + 2) for x, t in zip(found, total))
        weights[feature] = math.log(right / wrong)
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, certain, added``: the spans that are always reported, and those that the classifier adds.

    Spans have ``kind`` (a place in ``KINDS``), ``start`` and ``end`` in code points, and
    are sorted by these.  Missing texts count as empty.  Every row has a result of its own,
    so ids may repeat or be missing.
    """
    text = text_or_empty("text")
    found = stored(docs.select("doc_id", _certain(text).alias("certain"), _uncertain(text).alias("uncertain")))
    personal = estimate_trust(found.select(F.inline(F.concat("certain", "uncertain"))))
    weights = train_classifier(found.select(F.inline("uncertain")), personal)
    known = F.create_map(*[F.lit(x) for item in weights.items() for x in item])

    def is_personal(span: Column) -> Column:
        score = F.aggregate(_features(lambda x: span[x]), F.lit(weights[""]), lambda s, f: s + F.coalesce(F.try_element_at(known, f), F.lit(0.0)))
        return score > 0

    def places(spans: Column) -> Column:
        return F.sort_array(F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))

    return found.select("doc_id", places(F.col("certain")).alias("certain"), places(F.filter("uncertain", is_personal)).alias("added"))


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """The spans of ``find_personal_data`` as text: certain ones counted by kind and hashed, all of them listed."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    every = F.sort_array(F.concat("certain", "added"))
    return find_personal_data(docs).select("doc_id", *map(count, KINDS[:4]), F.sha2(listed(F.col("certain")), 256).alias("base_sha256"), listed(every).alias("spans"))
