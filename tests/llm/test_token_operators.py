"""Operators on tokens and parts of texts, against plain versions and exact round trips; odd rows included."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from supportlake.llm import byte_bpe, fill_in_middle, perfect_hash, queries, token_alignment

SCHEMA = "doc_id long, text string, ids string, form string, output string"
# Invented texts: endings, numbers, white space, letters of several scripts, rows of one letter, and words of an alphabet with many merges.
ODD = [None, "", " ", "a", "it's  the users' 1234th\n\n \t try", "é漢字🎉 ½ ▁ <0x41> <|endoftext|>", "a" * 5000, "<P>", "x<M>y", " <S", "the" * 900, "\r\n\x00\x1c z"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(300))) for letters in ("abc", "etaoin shrd", "aB1 '\n", "éàü漢字🎉 x", ["the", " and", "ing", "ion", " "]) for _ in range(30)]
    return ODD + made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{root}/documents.parquet")
    return root


@pytest.fixture(scope="module")
def merges():
    return byte_bpe.Merges.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def digest(text):
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_tokens_equal_those_of_a_word_by_word_encoder(spark, folder, texts, merges):
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.WORDS, mergeable_ranks=merges.ranks, special_tokens={})
    got = queries.byte_tokens(spark, folder).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        ids = plain.encode_ordinary(text)
        assert tuple(r)[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(text))


def smallest_rank_first(ranks, word):
    parts = [bytes([b]) for b in word]
    while word not in ranks and len(parts) > 1:
        rank, i = min((ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == 1 << 40:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[word]] if word in ranks else [ranks[p] for p in parts]


def test_merges_keep_their_order_in_any_vocabulary():
    rng = random.Random(9)
    for _ in range(150):
        tokens = {"".join(rng.choice("abc") for _ in range(rng.randint(2, 5))).encode() for _ in range(25)}
        ranks = {bytes([b]): b for b in range(256)} | {t: 256 + i for i, t in enumerate(rng.sample(sorted(tokens), len(tokens)))}
        own = byte_bpe.Merges(ranks)
        words = ["".join(rng.choice("abc") for _ in range(rng.randrange(25))).encode() for _ in range(20)]
        ids, bounds = own.replay(words)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [smallest_rank_first(ranks, w) if w else [] for w in words]


def test_an_empty_table_has_no_tokens(spark, merges):
    none = spark.createDataFrame([], SCHEMA)
    assert byte_bpe.decode(byte_bpe.encode(none, merges), merges).columns == ["doc_id", "ids", "decoded"]
    assert byte_bpe.encode(none, merges).count() == fill_in_middle.restore(fill_in_middle.transform(none)).count() == 0


def test_texts_are_cut_by_their_id_and_restored(spark, folder, texts):
    got = queries.middle_filling_texts(spark, folder).collect()
    assert len(got) == len(texts) + 2 and len({r.form for r in got}) == 3
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        numbers = [int(digest(f"1:{'' if r.doc_id is None else r.doc_id}")[i:i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted(x % (len(text) + 1) for x in numbers[:2])
        if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or numbers[2] % 100 >= 90:
            want = "plain", None, None, text
        elif numbers[3] % 100 < 20:
            want = "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
        else:
            want = "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
        assert tuple(r)[1:] == (len(text), *want[:3], digest(want[3]), digest(text))


def test_other_sentinels_and_shares():
    form = fill_in_middle.Format("<|before|>", "<|after|>", "<|between|>", plain_percent=0, suffix_first_percent=50, seed=7)
    seen = set()
    for i in range(200):
        text = ("ünïcode text " * (i % 9 + 1)).encode()
        kind, *_, output = form.apply(i, text)
        seen.add(kind)
        assert form.invert(kind, output) == text != output
    assert seen == {"psm", "spm"}


def test_perfect_hashes_number_their_keys():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 63, 5000):
        keys = np.unique(rng.integers(0, 1 << 60, n))
        number = perfect_hash.PerfectHash(keys)
        assert sorted(number(keys)) == list(range(len(keys)))
        assert (number(keys + (1 << 61)) == -1).all()


@pytest.fixture(scope="module")
def alignments(texts):
    """Each document's tokens and links, pair by pair, and the documents that link each pair."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    letters = {c: b for b, c in _byte_letters().items()}
    names = {i: bytes(letters[c] for c in token) for token, i in a.get_vocab(with_added_tokens=False).items() if all(c in letters for c in token)}
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    spell = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found, documents = [], Counter()
    for text in [*texts, texts[4], "no id"]:
        links, groups = [], []
        if text:
            mine, other = ([(i, f(i)) for i in ids] for f, ids in ((names.get, a.encode(" " + text, add_special_tokens=False).ids), (spell, b.encode(text))))
            if b"".join(t for _, t in mine) == b"".join(t for _, t in other) == (" " + text).encode():
                ends = [np.cumsum([len(t) for _, t in own]).tolist() for own in (mine, other)]
                start = i = j = 0
                for end in sorted(set(ends[0]) | set(ends[1])):
                    i, j = (next(k for k, e in enumerate(own) if e >= end) for own in ends)
                    links.append((mine[i][0], other[j][0]))
                for end in sorted(set(ends[0]) & set(ends[1])):
                    groups.append("|".join(",".join(str(t[0]) for t, e in zip(own, at) if start < e <= end) for own, at in ((mine, ends[0]), (other, ends[1]))))
                    start = end
        documents.update(set(links))
        found.append((sum(g.split("|")[0].count(",") + 1 for g in groups), sum(g.split("|")[1].count(",") + 1 for g in groups), links, groups))
    most = Counter()
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    return [(x, y, len(groups), len(links), sum(documents[p] == most[p[0]] for p in links), sum(documents[p] for p in links), digest(";".join(groups)) if groups else "")
            for x, y, links, groups in found]


def _byte_letters():
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in plain)}


def test_alignments_equal_those_found_pair_by_pair(spark, folder, texts, alignments):
    got = queries.aligned_tokens(spark, folder).collect()
    key = lambda row: (row[0] is None, row)
    want = [(i, *x) for i, x in enumerate(alignments[:len(texts)])] + [(4, *alignments[-2]), (None, *alignments[-1])]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    # The piece vocabulary writes a space as U+2581, so it can't spell that letter.
    assert {r.doc_id for r in got if not r.n_links} == {i for i, t in enumerate(texts) if not t or "▁" in t}


def test_small_blocks_of_pairs_give_the_same_counts(spark, folder):
    own = os.environ["TOKENIZER_DIR"]
    vocabularies = token_alignment.ByteVocabulary(f"{own}/byte_bpe_50k.json"), token_alignment.PieceVocabulary(f"{own}/piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [sorted(map(str, token_alignment.align_tokens(docs, *vocabularies, size).collect())) for size in (700, 1 << 20)]
    assert rows[0] == rows[1]
    assert token_alignment.align_tokens(docs.limit(0), *vocabularies).count() == 0
