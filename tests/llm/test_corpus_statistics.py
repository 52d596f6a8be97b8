"""Source divergence, min-max near-duplicates and collocations against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from vitalframe.llm.collocations import collocations
from vitalframe.llm.minmax_dedup import near_duplicates
from vitalframe.llm.source_divergence import source_divergence

# Columns whose names clash with those that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, node long, phrase string, root string"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2, None, "y") for r in rows], SCHEMA).repartition(5)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(11)
    words = ["the", "of", "Ünter", "Straße", "a\x01", "x\x1fy", *("".join(rng.choice("aeinrst") for _ in range(rng.randint(1, 5))) for _ in range(60))]
    weights = [1 / (k + 1) for k in range(len(words))]
    signs = [" "] * 30 + [", ", ". ", "\n", "\t", "  ", "-", "\x0c"]
    text = lambda n: "".join(w + rng.choice(signs) for w in rng.choices(words, weights, k=n))
    rows = [(i, text(rng.randint(0, 120)), rng.choice(["en", "en", "en", "de", None]), rng.choice(["s0", "s0", "s1", "Ä", "", None])) for i in range(400)]
    phrase = "made up phrase of five words here"
    rows += [(1000 + i, f"{phrase}; {text(3)}", "en", "s2") for i in range(40)]
    return rows + [(2000, None, "en", "s3"), (2001, "", "fr", "s1"), (2002, "123 ...", "fr", "s2"), (None, text(50), None, None), (5, text(20), "en", "s0"), rows[3], rows[3]]


def expected_divergence(rows, least, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower(text))
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        shares = {}
        whole = sum((groups[g] for g in groups if g[0] == lang), Counter())
        for name, n in [*((g[1], groups[g]) for g in groups if g[0] == lang), (None, whole)]:
            total = sum(n[t] for t in kept) + 5 * len(kept)
            shares[name] = {t: 1 + 1_000_000_000 * (n[t] + 5) // total for t in kept}
        for source in [s for s in shares if s is not None]:
            p = shares[source]
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode(), other) for other, q in shares.items() if other not in (None, source)]
            more = [(shares[None][t] - p[t], t.encode(), t) for t in kept if groups[lang, source][t] and p[t] > shares[None][t]]
            out += [(lang, source, "pair", x[2], -x[0], k + 1) for k, x in enumerate(sorted(pairs))]
            out += [(lang, source, "term", x[2], -x[0], k + 1) for k, x in enumerate(sorted(more)[:top])]
    return sorted(out)


@pytest.mark.parametrize("slice_terms", [7, 4096])
def test_divergence_matches_brute_force(spark, prose, slice_terms):
    found = source_divergence(table(spark, prose), min_docs=30, top=5, slice_terms=slice_terms)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == expected_divergence(prose, 30, 5)


def test_shares_stay_exact_for_huge_counts():
    import numpy as np

    from vitalframe.llm.source_divergence import shares

    counts, total = [0, 7, 10**15], 3 * 10**15 + 1
    assert shares(np.array(counts), total).tolist() == [1 + (c + 5) * 10**9 // total for c in counts]


def test_term_counts_hold_one_source_at_a_time():
    """Many sources in one batch take no more memory than a few."""
    from vitalframe.llm.source_divergence import group_counts

    def peak(sources):
        # Terms made up for the test: each source has 20,000 of its own.
        letters = str.maketrans("0123456789", "abcdefghij")
        texts = [" ".join(str(s * 100_000 + i).translate(letters) for i in range(20_000)).encode() for s in range(sources)]
        batch = pa.RecordBatch.from_arrays([pa.array(["en"] * sources), pa.array([f"s{s}" for s in range(sources)]), pa.array(texts)], ["lang", "source", "text"])
        del texts
        tracemalloc.start()
        try:
            rows = sum(out.num_rows for out in group_counts([batch]))
            return rows, tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    (few, low), (many, high) = peak(2), peak(20)
    assert (few, many) == (2 * 20_001, 20 * 20_001)
    assert high < 1.5 * low


def expected_collocations(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        needless = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in phrases.items():
            if p not in needless:
                score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n + 1, p.decode(), -a, l, r, words[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least, top, budget", [(20, 2000, 400_000), (20, 10, 5), (3, 2000, 40)])
def test_collocations_match_brute_force(spark, prose, least, top, budget):
    found = collocations(table(spark, prose), least=least, top=top, budget=budget)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    got, expected = sorted(map(tuple, found.collect())), expected_collocations(prose, least, top)
    assert got == expected and len(got) > 10


def expected_groups(rows, width, similarity):
    sets = []
    for _, text, *_ in rows:
        words = re.findall("[^ \t-\r]+", lower(text))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    ids = defaultdict(list)
    for i, row in enumerate(rows):
        ids[find(i)].append(row[0])
    named = {r: min((x for x in group if x is not None), default=None) for r, group in ids.items()}
    return sorted(((row[0], len(s), named[find(i)]) for i, (row, s) in enumerate(zip(rows, sets))), key=repr)


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    from vitalframe.llm import minmax_dedup

    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("aeinrst") for _ in range(6)) for _ in range(n))
    texts = [text(rng.randint(1, 80)) for _ in range(60)]
    for base in (text(100), text(300), text(60)):
        texts += [edited(rng, base, k % 9) for k in range(40)]
    chain = text(200).split()  # each link of a chain is near the next only
    texts += [" ".join(chain[k * 8 : k * 8 + 100]) for k in range(12)]
    texts += [None, "", " \t", None, "one", "One", "two words", texts[0], texts[70].upper(), "long " * 200_000]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)] + [(None, texts[80], "en", "s"), (None, "no id at all", "en", "s"), (3, texts[3], "en", "s"), (3, "same id again", "en", "s")]
    expected = expected_groups(rows, 4, 80)
    got = near_duplicates(table(spark, rows), shingle=4).collect()
    assert sorted(((r.id, r.n_shingles, r.component_id) for r in got), key=repr) == expected
    assert all(r.kept == (r.id == r.component_id) for r in got)
    monkeypatch.setattr(minmax_dedup, "TILE", 7)
    monkeypatch.setattr(minmax_dedup, "TILE_HASHES", 2000)
    got = near_duplicates(table(spark, rows), shingle=4).collect()
    assert sorted(((r.id, r.n_shingles, r.component_id) for r in got), key=repr) == expected


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, [])
    assert not source_divergence(empty).collect() and not near_duplicates(empty).collect() and not collocations(empty).collect()
