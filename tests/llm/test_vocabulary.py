"""Vocabulary, spelling and overlap operators against brute force on small rows. All texts are made up for the tests."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from paddock.llm import divergence, overlap, spelling

DOCUMENTS = "doc_id long, text string, lang string, source string, value long, rank int, n long, size long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def documents(spark, rows):
    """Rows of (id, text, lang, source), with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 1, 1, 1, 1) for row in rows], DOCUMENTS)


ODD = [None, "", "  \n", "a", "Ünïcode ß 漢字 😀 漢字", "x" * 5000, "Éclairage éclairage ÉCLAIRAGE", "x" * 4999 + " " + "x" * 5000]


def prose(pick, n, words=60):
    return " ".join(pick.choice("abcdé") * pick.choice([1, 2, 9]) + "letter"[: pick.randrange(7)] + str(pick.randrange(words))[:1] for _ in range(n))


def reference_divergence(rows, least, top):
    held, uses = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        held[lang or ""].update({lower(t) for t in terms})
        uses[lang or "", source or ""].update(map(lower, terms))
    found = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        sources = {s: c for (own, s), c in uses.items() if own == lang}

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for s in sources:
            others = sorted((-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t])[:top]
            for part, ranked in (("pair", others), ("term", terms)):
                found |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("least", [1, 3, 400])
def test_divergence_equals_counting_every_term(spark, least):
    pick = random.Random(7)
    rows = [(i, prose(pick, 30), pick.choice(["en", "de", None]), pick.choice(["s1", "s2", "é", None])) for i in range(120)]
    rows += [(i, t, "en", "s1") for i, t in enumerate(ODD)] * 2 + [(1, "only", "xx", "s9")]
    found = [tuple(r) for r in divergence.source_divergence(documents(spark, rows), least, 4).collect()]
    assert len(found) == len(set(found)) and set(found) == reference_divergence(rows, least, 4)


def reference_words(rows):
    found = Counter()
    for name, text, *_ in rows:
        for word in map(lower, re.findall("[A-Za-zÀ-ÿ]+", text or "")):
            digest = zlib.crc32(f"{'' if name is None else name}:{word}".encode())
            at = digest % len(word) if digest % 31 == 0 else len(word)
            found[word[:at] + word[at + 1 :]] += 1
    return {w: n for w, n in found.items() if len(w) >= 7 and n >= 2}


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) <= 1 and a[at + 1 :] == b[at + (len(a) == len(b)) :]


def reference_variants(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 10 * words[w]}
    found = set()
    for word in words:
        root = word
        while root in form:
            root = form[root]
        found.add((word, form.get(word), root, words[word], len(near[word]), words.get(form.get(word))))
    return found


def test_words_lose_letters_alike_in_every_run(spark):
    pick = random.Random(3)
    rows = [(i, prose(pick, 80), "en", "s") for i in range(40)] + [(None, t, None, None) for t in ODD] + [(5, t, "en", "s") for t in ODD]
    assert {r.word: r.n for r in spelling.corpus_words(documents(spark, rows)).collect()} == reference_words(rows)


def test_variants_equal_comparing_all_words(spark):
    pick = random.Random(4)
    words = {"x" * n: 40 * n * n for n in range(62, 70)} | {"é" * 9: 5, "é" * 8 + "a": 60, "q" * 700: 2, "q" * 699: 30, "q" * 350 + "z" + "q" * 349: 2}
    for _ in range(60):
        word = "".join(pick.choice("abé") for _ in range(pick.randrange(7, 20)))
        for _ in range(6):
            at = pick.randrange(len(word))
            words[word] = pick.choice([2, 3, 40, 500, 500, 7000, 10**10])
            word = word[:at] + pick.choice(["", "a", "b", "é", "ab"]) + word[at + 1 :]
            word = word if len(word) >= 7 else word + "bababab"
    found = [tuple(r) for r in spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()]
    assert len(found) == len(words) and set(found) == reference_variants(words)


def reference_overlaps(rows):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        sets.append({tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {(i, len(a), label[i]) for i, a in enumerate(sets)}


def test_overlap_groups_equal_all_pairs_along_chains(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BOX", 16)
    pick = random.Random(5)
    base = [f"w{pick.randrange(9999)}" for _ in range(60)]
    texts, current = list(ODD), list(base)
    for k in range(250):
        current = list(base) if k % 7 == 0 and pick.random() < 0.5 else current
        current[pick.randrange(60)] = f"v{pick.randrange(9999)}"
        texts.append(" ".join(current))
    texts += [" ".join(base[:n]) for n in range(1, 40)] + texts[10:15] + [" ".join(base).upper()]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)]
    found = [tuple(r) for r in overlap.overlapping_groups(documents(spark, rows)).collect()]
    assert len(found) == len(rows) and set(found) == reference_overlaps(rows)


def test_overlap_of_rows_without_an_id_or_with_a_repeated_one(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(7, text, "en", "s"), (None, text, "en", "s"), (3, text + " more", "en", "s"), (None, "alone here now", "en", "s"), (7, "other words here", "en", "s")]
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in overlap.overlapping_groups(documents(spark, rows)).collect()}
    assert found == {(7, 48, 3), (None, 48, 3), (3, 49, 3), (None, 1, None), (7, 1, 7)}


@pytest.mark.parametrize("operator", [divergence.source_divergence, lambda d: spelling.group_variants(spelling.corpus_words(d)), overlap.overlapping_groups])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0
