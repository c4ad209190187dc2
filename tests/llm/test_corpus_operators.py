"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import components, contamination, encoding, jaccard, language_model, licenses, lines, packing, token_counts, tokens, toxicity, vectors
from tillroll.llm.words import FOLD_CASE, split_words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n long, label string"
ODD = [None, "", "  \n\t ", "x", "One two three four", "é ß 漢字\x1f", "a" * 5000, " lead and  double\n\nspace "]


def made_texts(seed: int = 3) -> list[str | None]:
    """Random texts with near copies, exact copies and shared lines."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcde") for _ in range(draw.randint(1, 4)))
    shared = [" ".join(word() for _ in range(12)) for _ in range(4)]
    texts: list[str | None] = list(ODD)
    for _ in range(40):
        base = [word() for _ in range(draw.choice([4, 5, 8, 9, 15, 60, 300]))]
        for _ in range(draw.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 3])):
                copy[draw.randrange(len(copy))] = word()
            text = " ".join(copy)
            texts.append(text + "\n" + draw.choice(shared).upper() if draw.random() < 0.4 else text)
    return texts


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 7, "kept") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def test_words_are_split_and_folded():
    words = split_words(pa.array([" A bÉ\x0bC ", None, "", "b"]), FOLD_CASE)
    found = [words.vocabulary[int(c)].as_py() for c in words.codes]
    assert found == ["a", "bÉ", "c", "b"]
    assert words.counts().tolist() == [3, 0, 0, 1]


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    found = {r.id: r.component for r in components.components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert found == {i: 20 for i in range(20, 61)} | {i: 100 for i in range(100, 140)}


def shingles(text):
    words = WORDS.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    texts = made_texts()
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_a_cluster_in_several_blocks_gives_the_same_groups(spark, monkeypatch):
    texts = [" ".join(["w%d" % i for i in range(60)] + ["v%d" % j]) for j in range(30)]
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 4)
    assert {r.component_id for r in jaccard.near_duplicates(documents(spark, texts)).collect()} == {0}


def test_copies_enter_a_cell_once(spark, monkeypatch):
    links = jaccard._links

    def watched(threshold):
        def run(group):
            assert len(set(group["set_id"].to_pylist())) == group.num_rows
            return links(threshold)(group)

        return run

    monkeypatch.setattr(jaccard, "_links", watched)
    monkeypatch.setattr(jaccard, "MARK_BITS", 6)  # so crowded that all copies pass
    base = " ".join("w%d" % i for i in range(60))
    texts = [base] * 200 + [base + " end"]
    assert {r.component_id for r in jaccard.near_duplicates(documents(spark, texts)).collect()} == {0}


def test_near_copies_are_tied_by_few_links(spark, monkeypatch):
    # Every copy has another word replaced, so that all share keys with most others.
    words = ["w%d" % i for i in range(150)]
    texts = [" ".join(words[:k] + ["changed"] + words[k + 1 :]) for k in range(150)]
    links, group = [], jaccard.components

    def watched(ties):
        links.append(ties.count())
        return group(ties)

    monkeypatch.setattr(jaccard, "components", watched)
    assert {r.component_id for r in jaccard.near_duplicates(documents(spark, texts)).collect()} == {0}
    assert max(links) < 2 * len(texts)


def test_texts_chained_by_common_lines_leave_their_cluster(spark, monkeypatch):
    # Every text shares a line with the next one, which is far from enough to link; the last two differ in a word.
    line = lambda k: " ".join(f"w{k}x{i}" for i in range(12))
    texts = [f"{line(k)}\n{line(k + 1)}" for k in range(60)]
    texts.append(texts[-1] + " more")
    compared = []
    cells = jaccard._cells

    def watched(clusters):
        compared.append(clusters.groupBy("cluster").count().agg({"count": "max"}).first()[0])
        return cells(clusters)

    monkeypatch.setattr(jaccard, "BLOCK_SETS", 8)
    monkeypatch.setattr(jaccard, "_cells", watched)
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(documents(spark, texts)).collect()}
    assert found == {k: min(k, 59) for k in range(61)}
    assert compared[0] < 30


def test_near_duplicates_without_ids_or_rows(spark):
    rows = [(None, "a b c d e f", 1, "x"), (3, "a b c d e f", 1, "x"), (3, "a b c d e f", 1, "x")]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id) for r in found if r.doc_id) == [(3, 2, 3)] * 2
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert jaccard.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_lines_stay_in_the_last_document(spark):
    texts = made_texts()
    keys = [[line.strip(" \t\n\x0b\x0c\r").translate(LOWER) for line in (t or "").split("\n")] for t in texts]
    holders: dict[str, list[int]] = {}
    for i, own in enumerate(keys):
        for key in {k for k in own if len(k) >= 20}:
            holders.setdefault(key, []).append(i)
    stays = [[len(k) < 20 or len(holders[k]) < 3 or holders[k][-1] == i for k in own] for i, own in enumerate(keys)]
    kept = ["\n".join(x for x, s in zip((t or "").split("\n"), own) if s) for t, own in zip(texts, stays)]
    assert sum(not s for own in stays for s in own) > 10
    for r in lines.keep_bitmaps(documents(spark, texts)).collect():
        assert lines.unpack_keep(r.keep, r.n_lines).tolist() == stays[r.doc_id]
        assert (r.n_dropped, r.kept_sha256) == (stays[r.doc_id].count(False), hashlib.sha256(kept[r.doc_id].encode()).hexdigest())
    cut = lines.without_shared_lines(documents(spark, texts))
    assert cut.columns == ["doc_id", "text", "n", "label"]
    assert {r.doc_id: r.text or "" for r in cut.collect()} == dict(enumerate(kept))
    assert lines.keep_bitmaps(spark.createDataFrame([], SCHEMA)).count() == 0


def test_benchmark_passages_are_found_word_by_word(spark, monkeypatch):
    item = " ".join(f"q{i}" for i in range(20))
    bench = [(1, item), (2, "short Item, here"), (3, None), (4, ""), (10, item)]
    texts = [None, "", "nothing", "x " * 10 + item.upper().replace(" ", "--") + " y", "a short item here", " ".join(item.split()[:12]), "short item", "q0 " + " ".join(item.split()[7:])]
    want = {3: (32 - 1, 20, [1, 10]), 4: (4, 3, [2]), 7: (14, 13, [1, 10])}
    for at_once in (400_000, 3):  # one slice and several
        monkeypatch.setattr(contamination, "SLICE_WINDOWS", at_once)
        found = contamination.benchmark_hits(documents(spark, texts), spark.createDataFrame(bench, "item_id long, text string"))
        rows = {r.doc_id: (r.n_words, r.hit, r.item_ids) for r in found.withColumn("hit", contamination.hit_words()).collect()}
        assert {i: r for i, r in rows.items() if r[1]} == want
    clean = contamination.without_contaminated(documents(spark, texts), spark.createDataFrame(bench, "item_id long, text string"))
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - set(want)
    assert contamination.benchmark_hits(documents(spark, texts), spark.createDataFrame([], "item_id long, text string")).where(contamination.hit_words() > 0).count() == 0


@pytest.fixture(scope="module")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return folder


def test_planes_give_the_ids_back():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1000, dtype=np.uint32)
    for n in (0, 1, 99, 100, 1000):
        assert tokens.unpack_planes(tokens.pack_planes(ids[:n], 100)).tolist() == ids[:n].tolist()


def test_token_files_hold_what_the_tokenizer_gives(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    texts = made_texts() + ["it's  'll ", "a <|endoftext|> b", "End.\nNext, too!?", "a 　 b\x85c", "12 3.5 %%% x_y\n"]
    start = 0
    found = {r.doc_id: r for r in tokens.read_tokens(tokens.token_chunks(documents(spark, texts), path)).collect()}
    for i, text in enumerate(texts):
        want = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, found[i].n_tokens) == (start, len(want))
        assert np.frombuffer(found[i].ids, "<u4").tolist() == want
        start += len(want)


def test_token_counts_match_the_tokenizers_library(spark, tokenizer_dir):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = [("▁", -3.0), *((c, -4.0) for c in "abcde"), ("ab", -8.0), ("▁a", -5.0), ("abc", -9.0), ("▁ab", -9.0), ("bc", -7.0), ("cde", -5.5)]
    whole = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0))
    whole.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always")])
    texts = [t for t in made_texts() if t is None or set(t) <= set("abcde \n")] + ["", None]
    rows = token_counts.count_tokens(documents(spark, texts), vocabulary).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(whole.encode(t or "").ids) for i, t in enumerate(texts)}


def test_vectors_match_all_pairs(spark):
    random_ = np.random.default_rng(5)
    base = random_.normal(size=(30, 16))
    made = np.concatenate([base, *(base[:12] + random_.normal(0, s, (12, 16)) for s in (0.02, 0.05, 0.1, 0.2)), base[:5]])
    label = np.arange(len(made)) % 2 * 0 + (np.arange(len(made)) % 7 == 0)
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(made, label))]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, made[0].tolist(), None)]
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    nodes, root = components.smallest_reachable(*np.nonzero(near))
    low = dict(zip(nodes.tolist(), root.tolist()))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    want = {i: (int(near[i].sum()), low.get(i, i), low.get(i, i) == i) for i in range(len(made))}
    assert found == want | {i: (0, i, True) for i in range(900, 905)}


def test_nearest_lattice_point_has_no_nearer_neighbour():
    points = np.random.default_rng(2).normal(0, 3, (200, 8))
    own = vectors.nearest_e8(points)
    best = ((points - own) ** 2).sum(axis=1)
    around = ((points[:, None] - own[:, None] - vectors.NEIGHBOURS) ** 2).sum(axis=2).min(axis=1)
    assert len(vectors.NEIGHBOURS) == 240 and (best <= around + 1e-9).all() and best.max() <= 1 + 1e-9


def test_batches_keep_to_the_budget_and_pad_least(spark):
    texts = ["x" * n for n in (0, 1, 5, 5, 6, 40, 41, 60, 100, 100, 101, 5000)] + [None]
    rows = packing.length_batches(documents(spark, texts), F.length("text"), budget=200, buckets=3)
    rows = rows.select("document.*", "length", "padded_length", "batch").toPandas()
    size = rows.groupby("batch").agg(total=("padded_length", "sum"), lengths=("padded_length", "nunique"), n=("doc_id", "size"))
    assert len(rows) == len(texts) and (size.lengths == 1).all()
    assert size.total[size.n > 1].max() <= 200 and rows.padded_length.ge(rows.length).all()
    assert sorted(rows.text.dropna()) == sorted(t for t in texts if t is not None)
    assert packing.length_batches(spark.createDataFrame([], SCHEMA), F.length("text")).count() == 0


def test_no_other_boundaries_pad_less():
    draw = random.Random(4)
    for _ in range(300):
        lengths = sorted(draw.sample(range(1, 40), draw.randint(1, 8)))
        counts = [draw.choice([1, 2, 5, 40]) for _ in lengths]
        buckets = draw.randint(1, 5)

        def padded(bounds):
            return sum(n * min(b for b in bounds if b >= length) for length, n in zip(lengths, counts))

        found = packing.best_boundaries(np.array(lengths), np.array(counts), buckets).tolist()
        every = (c + (lengths[-1],) for k in range(min(buckets, len(lengths))) for c in itertools.combinations(lengths[:-1], k))
        assert len(found) <= buckets and padded(found) == min(map(padded, every))


def test_batches_by_tokens(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = made_texts(6)
    found = packing.token_batches(documents(spark, texts), path, budget=500, buckets=4)
    library = Tokenizer.from_file(path)
    assert {r.document.doc_id: r.length for r in found.collect()} == {i: len(library.encode(t or "").ids) for i, t in enumerate(texts)}


def test_toxicity_knows_unseen_spellings(spark):
    """The insults are made up for the test."""
    draw = random.Random(1)
    word = lambda: "".join(draw.choice(["ta", "mo", "ri", "sel", "un", "ke"]) for _ in range(3))
    rude = lambda: "grobzak" + draw.choice(["er", "en", "ig", "um", "ost", "ia"])
    rows = [(i, " ".join([word() for _ in range(40)] + [rude() for _ in range(2 * (i % 4 == 0))]), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows, "id long, text string, label int"))
    new = [(0, word() + " grobzakolu " + word()), (1, " ".join(word() for _ in range(30))), (2, None), (3, "")]
    found = {r.doc_id: r.toxicity for r in toxicity.toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert found[0] > 0.9 and found[1] < 0.3 and found[2] == found[3] and 0 < found[2] < 0.5
    nothing = toxicity.train(spark.createDataFrame([], "id long, text string, label int"))
    assert {r.toxicity for r in toxicity.toxicity(spark.createDataFrame(new, "doc_id long, text string"), nothing).collect()} == {0.5}


def test_license_texts_match_in_any_spelling(spark):
    mit = dict(licenses.KNOWN)["MIT"]
    whole = "Copyright (c) 2020 A. N. Author\n\n" + licenses.KNOWN[0][1].replace("\n", "\n\n").replace(",", " ,")
    texts = [whole, "text\n  released under the MIT licence!\nmore", "Released under the MIT License. Not quite.", None, "", mit]
    found = {(r.doc_id, r.license, r.n_lines, r.whole_text) for r in licenses.license_matches(documents(spark, texts), spark.createDataFrame(licenses.KNOWN, "license string, text string")).collect()}
    assert found == {(0, "MIT", 0, True), (1, "MIT", 1, False), (5, "MIT", 1, True)}


def test_common_licenses_are_known_by_text_heading_and_notice(spark, tmp_path):
    read = lambda name: (licenses.TEXTS / f"{name}.txt").read_text()
    bsd = read("BSD-3-Clause").replace("the University", "Example Ltd").replace("THE REGENTS", "THE COPYRIGHT HOLDERS")
    for number in "123":
        bsd = bsd.replace(f"\n{number}. ", "\n\n* ")
    names = ["Apache-2.0", "BSD-2-Clause", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0"]
    texts = {name: read(name) for name in names} | {
        "BSD-3-Clause": "BSD 3-Clause License\n\nCopyright (c) 2021, Example Ltd\nAll rights reserved.\n\n" + bsd,
        "MIT": "The MIT License (MIT)\n\nCopyright (c) 2021 Example Ltd\n\n" + licenses.KNOWN[0][1],
        "CC-BY-NC-4.0": "This work is licensed under CC BY-NC 4.0.",
    }
    path = str(tmp_path / "documents.parquet")
    documents(spark, [*texts.values(), "This work is not licensed."]).write.parquet(path)
    found = licenses.document_licenses(spark, str(tmp_path)).where("whole_text").collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts))


def test_language_model_adds_up_and_counts_words(spark):
    texts = made_texts()
    scores = {r.doc_id: r for r in language_model.language_scores(documents(spark, texts), F.col("doc_id") % 3 != 0).collect()}
    counts: dict[str, int] = {}
    split = [[*WORDS.findall((t or "").translate(LOWER)), "\n"] for t in texts]
    for i, own in enumerate(split):
        for w in own if i % 3 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, own in enumerate(split):
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own)
        assert (scores[i].n_tokens, scores[i].n_known, scores[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert scores[i].base_score == pytest.approx(base) and scores[i].score < 0

    runs, _ = language_model.byte_runs(pa.array(["the cat sat on the mat", "the dog sat", "a hat"] * 3))
    run, n = np.unique(runs, return_counts=True)
    levels = []
    for k in range(language_model.ORDER + 1):
        short, of = np.unique(run & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
        total = np.bincount(of, n)
        levels.append((short[total > 3], total[total > 3]))
    trie = language_model.Trie(levels)
    for context in (b"", b"the", b"xyz", b"sat"):
        after = np.array([int.from_bytes(context, "big") << 8 | b for b in range(256)], np.uint64)
        assert 0.99 < (10 ** trie.score(after)).sum() <= 1 + 1e-9
    assert language_model.language_scores(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_rare_byte_runs_count_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOGETHER", 8)
    texts = ["on and on " * 30_000] * 10 + ["a zebra met a quagga", "the zebra met no quagga"]
    runs, _ = language_model.byte_runs(pa.array(texts[:-1]))
    run, n = np.unique(runs, return_counts=True)
    levels = []
    for k in range(language_model.ORDER + 1):
        short, of = np.unique(run & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
        levels.append((short, np.bincount(of, n)))
    trie = language_model.Trie(levels)
    scores = {r.doc_id: r for r in language_model.language_scores(documents(spark, texts), F.col("doc_id") < 11).collect()}
    assert (scores[10].n_known, scores[11].n_known) == (6, 4)  # "the" and "no" never occurred in training
    for i in (0, 10, 11):
        assert scores[i].score == pytest.approx(trie.score(language_model.byte_runs(pa.array([texts[i]]))[0]).sum())


def test_pieces_are_encoded_like_whole_texts(tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = made_texts(9)
    ids, starts = encoding.PieceEncoder(encoding.read_tokenizer(path)).encode(pa.array(texts))
    crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, starts[1:])]
    want = [np.array(e.ids, np.uint32).tobytes() for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert crc == [zlib.crc32(w) for w in want]
