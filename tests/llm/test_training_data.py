import itertools
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ramify.llm import language_id, packing, preferences, pseudo_likelihood, sharding
from rows import COLUMNS, ODD_TEXTS, documents, sentence

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


# Packing ---------------------------------------------------------------------------------------------

def test_packed_pieces_give_back_every_token(spark):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = [*ODD_TEXTS, "a <|endoftext|> b", "  spaced   out   text\n\n", *[sentence(rng, rng.randint(1, 900)) for _ in range(60)]]
    whole = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in packing.pack(documents(spark, texts), RANKS).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id][r.start] = ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        joined = [t for start in sorted(pieces[i]) for t in pieces[i][start]]
        assert joined == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *[p[1] for p in parts]])[:-1].tolist()
        assert sum(p[1] for p in parts) <= 1024
    assert packing.pack(spark.createDataFrame([], COLUMNS), RANKS).count() == 0


def test_a_very_long_run_of_white_space_is_packed(spark):
    from tokenizers import Tokenizer

    texts = ["a" + " " * 1_200_000 + "b <|endoftext|> c", "short"]
    whole = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    pieces = packing.pack(documents(spark, texts), RANKS).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        joined = [t for r in pieces if r.doc_id == i for t in np.frombuffer(r.ids, "<u4").tolist()]
        assert joined == [*whole.encode(text, add_special_tokens=False).ids, 0]


def test_packer_keeps_all_three_limits_and_wastes_little():
    rng = random.Random(6)
    limits = packing.Limits(tokens=100, segments=5, loss_tokens=60)
    packer, given, placed, full = packing.Packer(limits, pool=20), {}, defaultdict(int), []
    for i in range(500):
        given[i] = (rng.randint(1, 250), rng.randint(0, 100))
        full += packer.add(i, given[i][0], min(given[i]))
    full += packer.finish()
    for sequence in full:
        assert 0 < sum(n for _, _, n in sequence) <= 100 and len(sequence) <= 5
        assert sum(max(0, s + n - max(s, min(given[i]))) for i, s, n in sequence) <= 60
        for i, _, n in sequence:
            placed[i] += n
    assert placed == {i: n for i, (n, _) in given.items()}
    loss = sum(n - min(n, free) for n, free in given.values())
    # No packing can beat this bound, which ignores that examples arrive in order and pool.
    assert len(full) <= 1.2 * max(loss / 60, sum(placed.values()) / 100)
    with pytest.raises(ValueError):
        packing.Limits(loss_tokens=0)


# Sharding ---------------------------------------------------------------------------------------------

@pytest.mark.parametrize("seed", range(3))
def test_largest_shard_is_as_small_as_a_search_over_all_groups_finds(spark, seed):
    rng = random.Random(seed)
    # Places close together share hash ranges, so that blocks have to be divided several times.
    places = sorted({rng.getrandbits(62) for _ in range(300)} | {(1 << 60) + i for i in range(300)})
    sizes = [rng.randint(1, 100) for _ in places]
    groups = spark.createDataFrame(list(zip(places, sizes)), "place long, bytes long")
    cuts = [0, *[bisect_left(places, cut) for cut in sharding.find_cuts(groups, 7)], len(places)]
    shards = [sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])]
    best = [0, *np.cumsum(sizes).tolist()]  # smallest largest shard over all ways to cut, by dynamic programming
    for _ in range(6):
        totals = np.cumsum([0, *sizes])
        best = [min(max(best[j], totals[i] - totals[j]) for j in range(i + 1)) for i in range(len(totals))]
    assert len(shards) == 7 and max(shards) == best[-1]
    assert min(shards) > 0.97 * max(shards)


def test_shards_hold_whole_groups_and_number_their_rows(spark):
    rng = random.Random(7)
    texts = [*ODD_TEXTS[:6], *["the same long text " * 9] * 100, *[sentence(rng, rng.randint(5, 40)) for _ in range(200)]]
    rows = sharding.shard_texts(documents(spark, texts), shards=6).collect()
    shards = defaultdict(list)
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 8
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(6)) and len(rows) == len(texts)
    assert all(sorted(r.slot for r in some) == list(range(len(some))) for some in shards.values())
    assert len({r.shard for r in rows if texts[r.doc_id] == texts[6]}) == 1
    rest = sorted(sum(r["size"] for r in some) for some in shards.values())[:-1]  # the hot group has a shard of its own
    assert rest[-1] - rest[0] < 0.2 * rest[-1]
    assert sharding.shard_texts(spark.createDataFrame([], COLUMNS)).count() == 0


# Language ID --------------------------------------------------------------------------------------------

def test_languages_of_unseen_texts(spark):
    rng = random.Random(8)
    alphabets = {"aa": "abcde ", "bb": "cdefg ", "cc": "äöüde "}
    rows = [(i, "".join(rng.choice(alphabets[lang]) for _ in range(rng.randint(60, 600))), lang)
            for i, lang in enumerate(["aa", "bb", "cc"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    net = language_id.fit(docs.where(~language_id.held_out()))
    out = language_id.identify_language(docs.where(language_id.held_out()), net).collect()
    assert len(out) > 50 and np.mean([r.lang == r.lang_pred for r in out]) > 0.9
    odd = language_id.identify_language(documents(spark, [*ODD_TEXTS, "123 !² 4"]), net).collect()
    assert [r.doc_id for r in sorted(odd) if r.lang_pred == "und"] == [0, 1, 2, 8]
    assert all(0 <= r.score <= 1 for r in odd)
    assert language_id.fit(docs.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify_language(docs, None).collect()} == {"und"}


# Pseudo-likelihood -----------------------------------------------------------------------------------------

def test_context_makes_words_likelier_than_their_frequency(spark):
    rng = random.Random(9)
    ring = [f"w{i}" for i in range(40)]

    def walk(n):  # the next word follows from the one before
        at = rng.randrange(40)
        return " ".join(ring[(at + k) % 40] for k in range(n))

    texts = [*ODD_TEXTS, *[walk(400) for _ in range(150)], " ".join(rng.choice(ring) for _ in range(400))]
    rows = {r.doc_id: r for r in pseudo_likelihood.score_documents(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[0].n_words == rows[1].n_words == 0 and rows[0].mean_log_likelihood is None
    assert rows[20].mean_log_likelihood > -np.log(40) > rows[len(texts) - 1].mean_log_likelihood
    assert pseudo_likelihood.score_documents(spark.createDataFrame([], COLUMNS)).count() == 0


def test_every_word_is_a_training_target_once():
    lengths = [0, 1, 5, 31, 200_000]
    documents = [np.arange(n).astype("<u2").tobytes() for n in lengths]
    seen = np.concatenate([part for turn in range(2) for part in pseudo_likelihood.targets(documents, 1 << 16, turn, 2)])
    expected = np.concatenate([np.arange(n) % (1 << 16) for n in lengths])
    assert sorted(seen[:, -1]) == sorted(expected)
    first = seen[(seen[:, -1] == 0) & (seen[:, 2] == 1)]  # the documents' first words, where another one follows
    assert (first[:, :2] == 1 << 16).any()


def test_shares_come_from_exact_word_counts(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "BLOCK_WORDS", 500)  # several blocks per task
    rng = random.Random(19)
    texts = [*ODD_TEXTS, *[sentence(rng, 50) for _ in range(100)], *["Common words and " + sentence(rng, 3)] * 40]
    split = [(t or "").encode().lower().split() for t in texts]
    counts = Counter(itertools.chain.from_iterable(split))
    tokens, layout = pseudo_likelihood.tokenize(documents(spark, texts), "doc_id", "text")
    rows = {r.doc_id: r for r in tokens.collect()}
    cells = {word: cell for i, words in enumerate(split) for word, cell in zip(words, np.frombuffer(rows[i].cells, "<u2"), strict=True)}
    totals = Counter()
    for word, n in counts.items():
        totals[cells[word]] += n
    for i, words in enumerate(split):
        assert rows[i].share == pytest.approx(sum(np.log(counts[w] / totals[cells[w]]) for w in words))
    assert {cells[w] for w, _ in counts.most_common(10)} == set(range(10))
    assert layout == pseudo_likelihood.Layout.for_vocabulary(len(counts)) and max(cells.values()) < layout.cells


def test_network_chances_add_up_to_one_and_grow_with_the_vocabulary():
    layout = pseudo_likelihood.Layout.for_vocabulary(100)
    network = pseudo_likelihood.WindowNetwork(layout)
    context = np.array([[0, 5, layout.cells, 7]])
    chances = [np.exp(network.log_chance(context, np.array([cell]))) for cell in range(layout.cells)]
    assert sum(chances) == pytest.approx(1, abs=1e-4)
    assert pseudo_likelihood.Layout.for_vocabulary(10**9).cells > 4 * layout.cells


def test_documents_scored_together_do_not_see_each_other(monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "STEP", 7)  # steps end within documents
    layout = pseudo_likelihood.Layout.for_vocabulary(100)
    network = pseudo_likelihood.WindowNetwork(layout)
    documents = [np.arange(n).astype("<u2") for n in (0, 1, 2, 30, 0, 3)]
    expected = []
    for own in documents:
        around = pseudo_likelihood.neighbours(own, np.arange(len(own)), layout.cells)
        expected.append(sum(network.log_chance(row[None, :-1], row[-1:])[0] for row in around))
    assert network.log_likelihoods(documents) == pytest.approx(expected, rel=1e-5)
    assert network.log_likelihoods([documents[0]]) == [0]


# Preference pairs --------------------------------------------------------------------------------------------

def test_pairs_share_the_prompt_and_mask_all_but_the_assistant(spark):
    # Chat turns made up for the test.
    turns = [(1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "hello"), (1, "chosen", 2, "user", "more 😀"),
             (1, "chosen", 3, "assistant", "good"), (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "hello"),
             (1, "rejected", 2, "user", "more 😀"), (1, "rejected", 3, "assistant", "bad"), (1, "rejected", 4, "user", None),
             (2, "chosen", 0, None, "same"), (2, "rejected", 0, None, "same"), (3, "chosen", 0, "assistant", "alone"),
             (4, "other", 0, "user", "ignored")]
    frame = spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")
    rows = {r.pair_id: r for r in preferences.format_pairs(frame).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].n_prompt_turns == 3 and rows[1].prompt.count("<|end|>") == 3
    for side, said in (("chosen", "good"), ("rejected", "bad")):
        assert [rows[1][side][s.start:s.end] for s in rows[1][f"{side}_loss"]] == [said + preferences.TURN_END]
    assert (rows[2].n_prompt_turns, rows[2].chosen, rows[2].rejected) == (1, "", "")
    assert rows[3].prompt == rows[3].rejected == "" and "alone" in rows[3].chosen
    assert preferences.format_pairs(frame.limit(0)).count() == 0
