"""Line dedup, quality rules, mixing and personal data against plain Python on made-up rows."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabulon.llm import line_dedup, mixing, personal_data, quality

SCHEMA = "doc_id bigint, text string, source string, size int, target string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, texts, sources=None):
    """Made-up documents with extra columns whose names the operators use themselves."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, 1, "x") for i, (t, s) in enumerate(zip(texts, sources, strict=True))], SCHEMA)


def test_boilerplate_is_relative_to_the_site(spark):
    pages = [f"menu\nown line {i}\n\nend {i}" for i in range(20)]
    docs = frame(spark, [*pages, *[f"menu\nother {i}" if i == 0 else f"other {i}" for i in range(200)], None, ""],
                 ["a"] * 20 + ["b"] * 200 + [None, "b"])
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert len(got) == 222 and got[220] is None and got[221] == ""
    assert got[0] == pages[0]  # the site's first page keeps the line
    assert all(got[i] == f"own line {i}\n\nend {i}" for i in range(1, 20))
    assert got[20] == "menu\nother 0"  # rare on its own site


def test_lines_on_a_hundredth_of_the_pages_are_boilerplate(spark):
    docs = frame(spark, [f"own line {i}" + "\nfollow us" * (i % 100 == 0) + "\nsaid five times" * (i % 600 == 1) for i in range(3000)])
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert [i for i, text in got.items() if "follow us" in text] == [0]
    assert sum("said five times" in text for text in got.values()) == 5


def test_blank_lines_of_windows_texts_stay(spark):
    docs = frame(spark, [f"menu\r\n\r\nown line {i}\r" for i in range(20)] + ["menu\n\nthe same menu"])
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert got[0] == "menu\r\n\r\nown line 0\r" and got[20] == "\nthe same menu"
    assert all(got[i] == f"\r\nown line {i}\r" for i in range(1, 20))


def without_boilerplate(pages, ratio, least):
    """Plain Python version: ``pages`` maps ids to (site, text)."""
    sites, totals = {}, {}
    for i, (site, text) in sorted(pages.items()):
        totals.setdefault(site, set()).add(text)
        for line in {x.strip() for x in text.split("\n")} - {""}:
            sites.setdefault((site, line), []).append((i, text))
    spread = {key: len({text for _, text in found}) for key, found in sites.items()}
    first = {key: found[0][0] for key, found in sites.items()
             if spread[key] >= least and spread[key] > ratio * len(totals[key[0]])}
    return {i: "\n".join(x for x in text.split("\n") if first.get((site, x.strip()), i) == i)
            for i, (site, text) in pages.items()}


def test_boilerplate_equals_brute_force(spark):
    chosen = random.Random(4)
    pages = {i: (chosen.choice("aab"), "\n".join(chosen.choice(["", " "]) + f"line {int(chosen.paretovariate(0.4)) % 400}"
                                                for _ in range(chosen.randrange(1, 12)))) for i in range(300)}
    docs = frame(spark, [text for _, text in pages.values()], [site for site, _ in pages.values()])
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs, max_ratio=0.03).collect()}
    assert got == without_boilerplate(pages, 0.03, line_dedup.MIN_PAGES)
    assert sum(got[i] != text for i, (_, text) in pages.items()) > 100


def test_long_pages_with_many_boilerplate_lines(spark):
    shared = "\n".join(f"shared {i}" for i in range(30_000))
    docs = frame(spark, [f"own {k}\n{shared}\n" + "\n".join(f"own {k} {i}" for i in range(170_000)) for k in range(6)])
    sizes = {r.doc_id: r.n for r in line_dedup.drop_boilerplate(docs).selectExpr("doc_id", "size(split(text, '\n')) AS n").collect()}
    assert sizes == {0: 200_001} | {k: 170_001 for k in range(1, 6)}


def test_copies_of_a_page_are_not_boilerplate(spark):
    docs = frame(spark, ["the same page\nwith two lines"] * 50 + [f"page {i}" for i in range(50)])
    assert all("two lines" in r.text for r in line_dedup.drop_boilerplate(docs).where("doc_id < 50").collect())


def counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_rule_counts_match_plain_python(spark):
    texts = [None, "", " \n\t", "a b c d e a b c d e", "x " * 40, "one\ntwo\none\n\n one", "é𝒳 #*# |\x0b< a\xa0b",
             "a b c d e f g a b c d e z b c d e f", " ".join(map(str, range(300)))]
    got = {r.doc_id: tuple(r[c] for c in quality.COUNTS) for r in
           quality.measure(frame(spark, texts)).select("row.doc_id", *quality.COUNTS).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_hosts_with_a_bad_record_lose_hinted_documents(spark):
    good = " ".join(f"word{i}" for i in range(30))
    hint = " ".join(f"word{i} ###" for i in range(30))
    texts, hosts = [good] * 95 + [hint] * 5 + [hint] * 60 + [good] * 40, ["fine"] * 100 + ["bad"] * 100
    docs = frame(spark, texts, hosts)
    kept = {r.doc_id for r in quality.good_documents(docs).collect()}
    assert kept == {*range(100), *range(160, 200)}
    assert quality.good_documents(docs.limit(0)).columns == docs.columns
    assert quality.good_documents(docs.limit(0)).count() == 0


def test_equal_hosts_lose_nothing_for_their_record(spark):
    good, hint = (" ".join(f"word{i}{mark}" for i in range(30)) for mark in ("", " ###"))
    docs = frame(spark, [hint if i % 4 == 0 else good for i in range(400)], [f"host{i % 400 // 100}" for i in range(400)])
    assert quality.good_documents(docs).count() == 400


def test_targets_are_shared_by_weight_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10, 5.0), ("b", 1000, 2.0), (None, 500, 1.0), ("c", 0, 5.0)],
                                  "source string, source_size bigint, weight double")
    got = {r.source: r.target for r in mixing.fill_targets(sizes).collect()}
    assert got["a"] == 30 and got["c"] == 0
    assert got["b"] == pytest.approx(1480 * 2 / 3) and got[None] == pytest.approx(1480 / 3)


def test_mix_reaches_its_targets_and_repeats_itself(spark):
    texts = [" ".join(["w"] * (1 + i * 7 % 40)) for i in range(3000)] + [None, ""]
    docs = frame(spark, texts, [None if i % 10 == 0 else "hot" if i % 3 else "b" for i in range(3002)])
    first = mixing.mixed_documents(docs)
    taken = Counter(r.doc_id for r in first.collect())
    assert first.columns == docs.columns and max(taken.values()) <= 3
    assert taken == Counter(r.doc_id for r in mixing.mixed_documents(docs.repartition(7)).collect())
    keyed = mixing.with_keys(docs).drop("row")
    words, targets = defaultdict(int), {}
    for r in mixing.apply_plan(keyed, mixing.mixing_plan(keyed)).collect():
        assert r.copies == taken[r.doc_id]
        words[r.source] += r.copies * r.size
        targets[r.source] = r.target
    assert all(abs(words[s] - t) <= 20.5 for s, t in targets.items())
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def strict_spans(text):
    """The strict patterns in their plainest form."""
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    digits = lambda v: re.sub("[^0-9]", "", v)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern, valid) in enumerate(rules)
             for m in re.finditer(pattern, text or "") if valid(m[0])]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_strict_spans_match_plain_python(spark):
    # Made-up addresses and numbers for this test.
    texts = ["a@b.com_x@y.org a@b.c@d.e", "1.2.3.4.5.6.7.8 999.1.2.3.4 00001.2.3.4", "+1 (212) 555-0100, +49.30.1234567-",
             "4111 1111 1111 1111 41111111111111112 x4111-1111-1111-1111-", "é𝒳 x@y.zz 1 2 3 4 5 6 7 8 9 0 1 2 3", "", None,
             "--@--.-- %@a.b", "5" * 50 + " " + "1-" * 20, "+1+1 234 567 890 1", "a" * 5000 + "@x", "1 " * 5000]
    found = personal_data.find_personal_data(frame(spark, texts)).select("doc_id", personal_data.describe(F.col("base")).alias("b"))
    assert {r.doc_id: r.b for r in found.collect()} == {i: strict_spans(t) for i, t in enumerate(texts)}


def test_votes_add_announced_numbers_and_keep_strict_ones(spark):
    # Made-up addresses and numbers for this test.
    texts = [f"write to user{i}@example.com or call +1 212 555 0{i:03}" for i in range(50)] + ["call (212) 555-0199 today"]
    rows = personal_data.find_personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    assert all(len(r.base) == 2 for r in rows[:50])
    assert [(s.start, s.end) for s in rows[50].added] == [(5, 19)]


def test_votes_find_secrets_but_not_other_long_words(spark):
    # Made-up tokens, none of them ever in use.
    hexed = [f"{i * 7919 + 1:040x}".replace("0", "e", 30) for i in range(40)]
    texts = [f'say token = "{h}" and mail user{i}@example.com' for i, h in enumerate(hexed)]
    texts += ["Donaudampfschifffahrtsgesellschaft2 or part_number_of_the_order_12 in section aaaaaaaaaaaaaaaaaaaaaaaaaaaa1"]
    rows = personal_data.find_personal_data(frame(spark, texts)).select(personal_data.describe(F.col("added")).alias("spans"), "doc_id").orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["secret:13:53"] * 40 + [""]


def test_long_chains_and_thousands_of_matches(spark):
    texts = ["a@b" + ".c" * 50_000, "a [at] b" + " [dot] c" * 20_000, "a" * 300_000 + " at", "+1 234 567 8901, " * 3_000]
    found = {r.doc_id: r for r in personal_data.candidates(frame(spark, texts)).collect()}
    assert [(s.start, s.end) for s in found[0].base] == [(0, 100_003)]
    assert [(s.start, s.end) for s in found[1].loose] == [(0, 8 + 8 * 20_000)]
    assert not found[2].base and not found[2].loose
    assert [(s.start, s.end) for s in found[3].base] == [(17 * i, 17 * i + 15) for i in range(3_000)]
