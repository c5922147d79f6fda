"""Personal data in texts, found by labelers that vote on candidate spans.

Strict patterns with their checks (address parts, card checksum, number of digits) always count.
Looser patterns propose further spans: numbers without a country code, card numbers with a wrong
digit, spelled-out mail addresses, long network addresses, and secrets such as access tokens, for which
there is no strict pattern. Labelers then vote on every candidate: its pattern, its checksum or form,
a gazetteer of domains, issuers, codes and kinds of tokens, the words before it, and what touches it. Expectation-maximisation estimates from their agreements how reliable each
labeler is, without any labelled data, and a linear classifier trained on the resulting
probabilities decides about the looser spans.

Documents are searched with built-in Spark expressions only. The driver gets the number of
candidates per pattern of votes: at most five kinds times 3 ** 5 patterns.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .linear import fit_logistic
from .words import text_or_empty

KINDS = ["email", "ip", "card", "phone", "secret"]
# A match can only start where the run of characters before it starts, or right after another
# match. Saying so keeps the search linear on long runs. Repeated groups are possessive, since the
# search would otherwise go one call deeper with each repeat and overflow the stack on long chains.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++"
              r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++"),
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9+.-])(?<![0-9]\x20)\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![\x20.-]?[0-9])",
    # A long run of letters and digits, with a digit in it.
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
}
# Without these characters a text can't match.
NEEDS = {("email", True): "@", ("phone", True): "+", ("email", False): "at", ("ip", False): ":"}
# Common top-level domains, first digits of card issuers, first digits of dialling codes, shapes of tokens.
GAZETTEER = {
    "email": r"(?i)[.)\]]\x20?(com|org|net|edu|gov|info|io|de|fr|es|it|uk|nl|eu|ch|at|us|ca|au)$",
    "ip": r"^(?!0|127\.|255\.)", "card": r"^(3[0-9]|4|5[1-5]|6|2[2-7])", "phone": r"^\+?\(?[1-9]",
    "secret": r"^([0-9a-f]{32,}|[0-9A-F]{32,}|(AKIA|ASIA)[0-9A-Z]{16}|(gh[a-z]_|sk-|xox[a-z]-|eyJ).*)$",
}
# Words that announce the kind shortly before it, and words that announce another number.
CUES = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|correo|courriel|adresse)\b",
    "ip": r"(?i)\b(ip|host|server|client|login|address|adresse|dirección)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|payment|carte|karte|tarjeta)\b",
    "phone": r"(?i)\b(phone|tel|call|fax|mobile|cell|telefon|téléphone|teléfono)\b",
    "secret": r"(?i)\b(token|secret|key|apikey|password|passwd|pwd|auth|bearer|credentials?)\b",
}
OTHER = r"(?i)\b(isbn|issn|version|order|invoice|serial|sku|ref|section|page|commit|checksum|uuid)\b"
VOTERS = ["pattern", "form", "gazetteer", "context", "edges"]
BEFORE = 40
#: Matches of a text collected at a time.
PORTION = 256
SPAN = "struct<start:int,place:int,end:int,value:string,before:string,after:string>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str, place: int, needs: str | None) -> Column:
    """All matches as ``SPAN`` structs, with starts and ends in characters.

    The pieces between the matches and the matches themselves add up to the positions. They also
    give what stands around a match, so the text isn't searched again for it: up to ``BEFORE``
    characters before it, as far as the match before that, and the character after it.
    """
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    none = F.from_json(F.lit("[]"), f"array<{SPAN}>")

    def step(state: Column, pair: Column) -> Column:
        # The last match is complete once the piece behind it is known; a piece ends the text.
        last, gap, value = state["last"], pair["gap"], pair["value"]
        start = F.coalesce(last["end"], F.lit(0)) + F.length(gap)
        before = F.right(F.concat(F.coalesce(last["value"], F.lit("")), gap), F.lit(BEFORE))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), (start + F.length(value)).alias("end"),
                        value.alias("value"), before.alias("before"), F.lit("").alias("after"))
        after = F.left(F.concat(gap, F.coalesce(value, F.lit(""))), F.lit(1))
        return F.struct(F.when(value.isNotNull(), span).alias("last"), F.when(last.isNull(), state["found"]).otherwise(
            F.concat(state["found"], F.array(last.withField("after", after)))).alias("found"))

    def steps(state: Column, portion: Column) -> Column:
        own = F.aggregate(portion, F.struct(state["last"].alias("last"), none.alias("found")), step)
        return _bound(own, lambda own: F.struct(
            own["last"].alias("last"), F.concat(state["found"], own["found"]).alias("found")))

    # Spark copies the state in each step, so it only grows by whole portions.
    start = F.struct(F.lit(None).cast(SPAN).alias("last"), none.alias("found"))
    found = _bound(pairs, lambda pairs: F.aggregate(
        F.sequence(F.lit(1), F.size(pairs), F.lit(PORTION)), start,
        lambda state, at: steps(state, F.slice(pairs, at, F.lit(PORTION))), lambda s: s["found"]))
    return F.when(F.contains(text, F.lit(needs)) if needs else text.rlike("[0-9]"), found).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """The strict pattern's check."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(
            "^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "secret":
        return value.rlike("[A-Za-z]") & (F.length(_digits(value)) >= 3)
    return F.lit(True)


def _votes(kind: str, strict: bool, span: Column) -> list[Column]:
    """Each labeler's vote: 1 for personal data, -1 against, 0 if it can't say."""
    value, before, vote = span["value"], span["before"], lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    form = F.lit(True) if kind == "ip" else _valid(kind, value)
    known = value.rlike(GAZETTEER[kind])
    touches = F.concat(F.right(before, F.lit(1)), span["after"]).rlike(r"[\p{L}0-9_/=]")
    return [F.lit(int(strict)), vote(form, ~form), vote(known, ~known),
            vote(before.rlike(CUES[kind]), before.rlike(OTHER)), vote(~touches, touches)]


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, base, loose``: strict spans that pass their checks, and further candidates with
    their votes. A loose span that overlaps a strict one is left out."""
    body = F.col("text")
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
    found = rows.select("doc_id", "text", *[
        _matches(body, pattern, KINDS.index(kind), NEEDS.get((kind, strict))).alias(f"{kind}_{strict}")
        for strict, patterns in ((True, STRICT), (False, LOOSE)) for kind, pattern in patterns.items()])

    def voted(kind: str, column: Column, strict: bool) -> Column:
        return F.transform(column, lambda s: F.struct(
            s["start"].alias("start"), s["place"].alias("place"), s["end"].alias("end"),
            F.array(*_votes(kind, strict, s)).alias("votes")))

    def passing(kind: str) -> Column:
        return F.filter(f"{kind}_True", lambda s: _valid(kind, s["value"]))

    base = F.concat(*[voted(k, passing(k), True) for k in STRICT])
    loose = F.concat(*[voted(k, F.col(f"{k}_False"), False) for k in LOOSE],
                     voted("card", F.filter("card_True", lambda s: ~_valid("card", s["value"])), False))
    both = found.select("doc_id", F.array_sort(base).alias("base"), loose.alias("loose"))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return both.select("doc_id", "base", F.filter("loose", apart).alias("loose"))


def reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability that candidates with each row of votes are personal data.

    Starts from the majority. Each round estimates how often every labeler gives each answer for
    personal data and for the rest, then weighs the votes by that, until nothing moves any more.
    """
    share = 1 / (1 + np.exp(-votes.sum(1)))
    while True:
        logs = np.zeros((len(votes), 2))
        for y, weight in enumerate((counts * (1 - share), counts * share)):
            logs[:, y] = np.log(weight.sum() + 1)
            for column in votes.T:
                answers = np.array([weight[column == a].sum() + (2 if a == 2 * y - 1 else 1) for a in (-1, 0, 1)])
                logs[:, y] += np.log(answers / answers.sum())[column + 1]
        before, share = share, 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
        if np.abs(share - before).max() < 1e-6:
            return share


def _features(places: np.ndarray, votes: np.ndarray) -> np.ndarray:
    return np.column_stack([votes == 1, votes == -1, places[:, None] == np.arange(len(KINDS))])


def span_classifier(found: DataFrame) -> Column | None:
    """A function of a span struct: its score, positive for personal data. None without candidates."""
    rows = (found.select(F.explode(F.concat("base", "loose")).alias("s"))
            .groupBy("s.place", "s.votes").count().orderBy("place", "votes").collect())
    if not rows:
        return None
    votes, places = np.array([r.votes for r in rows]), np.array([r.place for r in rows])
    counts = np.array([r["count"] for r in rows], float)
    *weights, constant = fit_logistic(_features(places, votes), counts, reliabilities(votes, counts)).tolist()
    n = len(VOTERS)

    def score(span: Column) -> Column:
        total = constant + F.get(F.array(*map(F.lit, weights[2 * n:])), span["place"])
        for k in range(n):
            vote = F.get(span["votes"], F.lit(k))
            total = total + F.when(vote == 1, weights[k]).when(vote == -1, weights[n + k]).otherwise(0.0)
        return total

    return score


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, base, added``: a row per document with its spans, each ``start, place, end, votes``.

    ``place`` is the kind's place in ``KINDS``; ends are exclusive; positions count characters. A
    null text has no spans. Repeated rows get equal spans.
    """
    found = stage(candidates(docs, doc_id, text), "personal-data-candidates")
    score = span_classifier(found)
    added = F.filter("loose", lambda s: score(s) > 0) if score else F.col("loose")
    return found.select("doc_id", "base", added.alias("added"))


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by start and then by kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["place"]), s["start"], s["end"])), ",")
