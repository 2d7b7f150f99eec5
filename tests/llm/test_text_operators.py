"""Near copies, repeated strings, language, scores, packing, shards, lines and leaks on small made-up texts."""

import collections
import hashlib
import os
import random
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import decontamination, hash_ring, language_id, lm_scoring, meetings, packing, repeated_bytes, shingle_join
from tillstar.llm.ngram_trie import TrigramTrie
from tillstar.llm.text_arrays import text_slices, word_hashes

SCHEMA = "doc_id long, text string, extra string"
WORDS = "amber birch cedar dune ember frost grove hazel inlet juniper kelp lagoon maple north ocean pine quartz river stone tide".split()


def made_up_texts(seed=1):
    """Texts with copies, edited copies, shared passages, and odd rows; all invented for the test."""
    rng = random.Random(seed)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(5, 90))) for _ in range(30)]
    texts = [*base, base[0], base[1].upper(), base[2] + "  \n" + base[3], base[4] + "\n" + base[4]]
    for text in base[5:15]:
        words = text.split()
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts += [None, "", " \n\t", "one", "One", "a b c", "\x00 zero é ß 日本", "long " * 3000, "end of text <|endoftext|> next"]
    return [(k, t, None) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3).cache()


def tokens(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


def groups(ids, linked):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_similar_texts_match_all_pairs(docs):
    sets = {}
    for k, text, _ in made_up_texts():
        w = tokens(text)
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    linked = [(a, b) for a, b in combinations(sets, 2) if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = groups(sets, linked)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_texts(docs).collect()}
    assert got == {k: (len(s), label[k]) for k, s in sets.items()}
    assert len(linked) > 10


def test_repeated_strings_match_a_scan_of_all_windows(docs):
    seen, want = set(), {}
    for k, text, _ in made_up_texts():
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        want[k] = (int(gone.sum()), hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    got = {r.doc_id: (sum(s.end - s.start for s in r.removed), hashlib.sha256(r.kept).hexdigest()) for r in repeated_bytes.remove_repeats(docs).collect()}
    assert got == want
    assert sum(n for n, _ in want.values()) > 1000


def test_word_scores_count_exactly(docs):
    rows = docs.withColumn("training", F.col("doc_id") % 5 != 1)
    known = lm_scoring.Vocabulary.learn(rows.where("training"))
    got = {r.doc_id: r for r in lm_scoring.score_texts(rows, "training", known).collect()}
    texts = {k: [*tokens(t), None] for k, t, _ in made_up_texts()}
    counts = {}
    for k, words in texts.items():
        for w in words if k % 5 != 1 else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for k, words in texts.items():
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[k].base_score == pytest.approx(base)
    runs = [collections.Counter() for _ in range(4)]
    for k, words in texts.items():
        padded = ["<start>", "<start>", *words]
        for i in range(2, len(padded)) if k % 5 != 1 else ():
            for n in (2, 3):
                runs[n][tuple(padded[i - n + 1 : i + 1])] += 1
                runs[n - 1]["before", *padded[i - n + 1 : i]] += 1
    for k, words in texts.items():
        padded, score = ["<start>", "<start>", *words], 0
        for i in range(2, len(padded)):
            a, b, c = padded[i - 2 : i + 1]
            share = (counts.get(c, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))
            upper = lm_scoring.mix(runs[3][a, b, c], runs[2][b, c], share)
            score += np.log10(upper / lm_scoring.mix(runs[2]["before", a, b], runs[1]["before", b], 1))
        assert got[k].score == pytest.approx(score, abs=len(words) / 2000)


def test_trie_reads_the_same_from_a_mapped_file(tmp_path):
    rng = np.random.default_rng(1)
    # Many pairs, so that pointers pass 16 bits.
    word, one, two = rng.integers(0, 50, 200_000).astype(np.uint64) << np.uint64(50), rng.integers(0, 9000, 200_000).astype(np.uint32), rng.integers(0, 3, 200_000).astype(np.uint32)
    events = lm_scoring._distinct([(word, one, two, np.ones(len(word), np.int64))])
    kinds, count = np.unique(word, return_counts=True)
    trie = TrigramTrie.build(kinds, count, count / len(word), events, lm_scoring.mix)
    (tmp_path / "trie").write_bytes(trie.to_bytes())
    mapped = TrigramTrie.view(np.memmap(tmp_path / "trie", dtype=np.uint8, mode="r"))
    asked = np.r_[word[:500], np.uint64(5)], np.r_[one[:500], np.uint32(3)], np.r_[two[:500], np.uint32(1)]
    for a, b in zip(trie.look_up(*asked, (-9.0, -1.0)), mapped.look_up(*asked, (-9.0, -1.0)), strict=True):
        assert (a == b).all()
    index, upper, lower = trie.look_up(*asked, (-9.0, -1.0))
    assert (index[:500] >= 0).all() and (index[500], upper[500], lower[500]) == (-1, -9.0, -1.0)
    for k in range(50):
        same = word == word[k]
        pair = same & (one == one[k])
        n = (pair & (two == two[k])).sum(), pair.sum(), same.sum()
        assert upper[k] == pytest.approx(np.log10(lm_scoring.mix(n[0], n[1], n[2] / len(word))), abs=1e-3)
        assert lower[k] == pytest.approx(np.log10(lm_scoring.mix(n[1], n[2], 1)), abs=1e-3)


def test_language_of_unseen_texts(spark):
    # Invented sentences in two plain vocabularies.
    rng = random.Random(3)
    kinds = {"aa": "the and with that from this have they".split(), "bb": "der und mit dass von dies haben sie".split()}
    rows = [(k, " ".join(rng.choices(kinds[lang], k=20)), lang) for k, lang in enumerate(["aa", "bb"] * 20)]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows[:20], "id long, text string, lang string"))
    asked = [*rows[20:], (90, None, None), (91, "12 !?", None), (92, "", None)]
    got = language_id.identify_language(spark.createDataFrame(asked, "id long, text string, score string"), profiles).collect()
    assert [r.lang_pred for r in got] == [r[2] or "und" for r in asked]
    assert all(0 <= r.score <= 1 for r in got)
    none = language_id.learn_profiles(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.identify_language(spark.createDataFrame(rows, "id long, text string, l string"), none).collect()} == {"und"}


def test_packed_pieces_restore_every_token(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t, _ in made_up_texts()}
    pieces = packing.pack_documents(docs, length=64).collect()
    at = {k: 0 for k in ids}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == at[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        at[p.doc_id] += p.length
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.doc_id][p.start : at[p.doc_id]], dtype="<u4").tobytes())
    assert at == {k: len(x) for k, x in ids.items()}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 64


def test_shards_are_even_and_most_rows_stay(docs):
    keyed = docs.select("doc_id", F.xxhash64("text").alias("copies"))
    before, after = ({r.doc_id: r for r in hash_ring.assign_shards(keyed, ["copies"], ["copies", "doc_id"], n).collect()} for n in (5, 6))
    for placed, n in ((before, 5), (after, 6)):
        slots = [sorted(r.slot for r in placed.values() if r.shard == k) for k in range(n)]
        assert all(s == list(range(len(s))) for s in slots)
        assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sum(before[k].shard == after[k].shard for k in before) > len(before) / 2


def test_reworded_questions_are_found(spark):
    # The question and its variants are invented for the test.
    item = "a farmer called Anna sells 12 eggs to Bert and then Anna gives 12 more eggs away before noon, how many remain"
    rows = [
        (1, f"intro words here {item} and more"),
        (2, item.replace("Anna", "Clara").replace("12", "30")),
        (3, item.replace("12 more", "13 more")),
        (4, "nothing to see here but a farmer with eggs"),
        (5, None),
    ]
    leaks = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.reworded) for r in leaks.collect()} == {(1, 7, False), (2, 7, True)}


def test_short_questions_and_those_full_of_numbers_are_found(spark):
    # The questions are invented for the test.
    items = [(1, "Find the sum of 12, 15, 18, 21, 24, 27 and 30."), (2, "What is 17 plus 25?")]
    rows = [
        (1, f"now {items[0][1]} Good luck"),
        (2, "Find the sum of 2, 5, 8, 1, 4, 7 and 3."),
        (3, f"Question: {items[1][1]}"),
        (4, "What is 17 plus 26?"),
        (5, "Find the sum of 12, 15, 18, 21, 24, 27 or 30."),
    ]
    leaks = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in leaks.collect()) == [(1, 1, False), (2, 1, True), (3, 2, False)]


def test_different_numbers_may_become_equal(spark):
    # The question is invented for the test.
    item = "on the first day she buys 3 apples and 5 pears at the market and eats one of them at home"
    docs = spark.createDataFrame([(1, item.replace("3", "4").replace("5", "4"))], "doc_id long, text string")
    leaks = decontamination.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.reworded) for r in leaks.collect()] == [(1, 7, True)]


def test_repeated_windows_are_found_across_shards():
    rng = np.random.default_rng(3)
    passages = [rng.integers(97, 100, 300, dtype=np.uint8).tobytes() for _ in range(8)]
    segments = [passages[k][a : a + n] for k, a, n in zip(rng.integers(0, 8, 1600), rng.integers(0, 150, 1600), rng.integers(90, 151, 1600), strict=True)]
    places = rng.permutation(len(segments)) << 36
    assert sum(map(len, segments)) > 2 * repeated_bytes.SHARD_BYTES
    first, windows = {}, []
    for k, segment in enumerate(segments):
        for at in range(len(segment) - repeated_bytes.LENGTH + 1):
            window = segment[at : at + repeated_bytes.LENGTH]
            windows.append((k, at, window))
            first[window] = min(first.get(window, 1 << 62), int(places[k]) + at)
    expected = {(k, at) for k, at, window in windows if places[k] + at > first[window]}
    found = repeated_bytes.later_windows(segments, places)
    assert set(zip(*(x.tolist() for x in found), strict=True)) == expected


def test_word_hashes_ignore_slices_and_case():
    import pyarrow as pa

    column = pa.array(["Ab cd", None, "cd\tAB  é", ""])
    whole = [h for part in text_slices(column) for h in word_hashes(part)[1]]
    single = [h for part in text_slices(column, 1) for h in word_hashes(part)[1]]
    assert whole == single and whole[0] == whole[3] and whole[1] == whole[2] and len(whole) == 5


@pytest.mark.parametrize("links", [{(1, 2), (1, 5)}, {(1, 2), (3, 4), (2, 5)}])
def test_groups_find_links_away_from_the_centre(spark, links):
    meet = spark.createDataFrame([(7, item, 10, item) for item in range(1, 7)], "bucket long, item long, n long, odd long")
    similar = spark.createDataFrame(list(links), "a long, b long")
    groups = meetings.similar_groups(
        meet,
        lambda pairs: pairs.join(similar, ["a", "b"]),
        0.75,
        lambda rows: rows.withColumn("sketch", F.array(F.lit(0).cast("long"))),
        lambda n, *_: np.zeros(len(n)),
    )
    expected = {1: 1, 2: 1, 5: 1} | ({3: 3, 4: 3} if (3, 4) in links else {})
    assert {r.item: r.component for r in groups.collect()} == expected


def test_a_large_group_away_from_its_centre_forms_few_pairs(spark, monkeypatch):
    # Made-up copies of one text with two to four changed words each: most are alike only in part.
    rng = random.Random(8)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for k in range(1200):
        words = list(base)
        for at in rng.sample(range(120), rng.randint(1, 4)):
            words[at] = f"x{rng.randrange(3)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(116)} for t in texts]
    linked = [(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * (o := len(sets[a] & sets[b])) >= 75 * (len(sets[a]) + len(sets[b]) - o)]
    label = list(range(len(sets)))
    for a, b in linked:
        while label[a] != a:
            a = label[a]
        while label[b] != b:
            b = label[b]
        label[max(a, b)] = min(a, b)
    for k in range(len(label)):
        label[k] = label[label[k]]
    compared = []
    verify = shingle_join._similar
    monkeypatch.setattr(shingle_join, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or verify(pairs, *rest))
    got = {r.doc_id: r.component_id for r in shingle_join.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == dict(enumerate(label))
    assert sum(compared) < 60 * len(texts) < len(linked)
