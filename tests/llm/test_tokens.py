import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from postlens.llm import packing, token_files
from postlens.llm.common import open_file
from postlens.llm.token_counts import TokenTrie, count_tokens, count_words, learn_weights, ranked_pieces
from postlens.llm.tokens import TextEncoder, text_encoder

from .conftest import ODD_TEXTS, PIECES, TOKENIZER, make_docs


def ids_of(text):
    found = Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False)
    return np.array(found.ids, dtype="<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t'sAΣ.,1́")), max_size=40))
def test_cached_words_encode_like_whole_texts(text):
    assert text_encoder(TOKENIZER).encode(text) == ids_of(text)


@pytest.mark.parametrize("text", ["<|EndOfText|>", "a <|ENDOFTEXT|> b", "x<|StartOfText|>y", "<|endoftext|> <|EndOfText|>"])
def test_special_strings_in_other_case_are_ordinary(text):
    assert text_encoder(TOKENIZER).encode(text) == ids_of(text)


def test_new_words_of_plain_letters_go_straight_to_the_model(monkeypatch):
    encoder = TextEncoder(TOKENIZER)
    encoder.encode(", ... '!")
    monkeypatch.setattr(encoder, "whole", None)
    text = "Thrumbledore, straßenmöhre... déjàvoir'! ÿøþ"
    assert encoder.encode(text) == ids_of(text)


def test_words_stay_whole_where_the_tokenizer_keeps_symbols_with_letters(tmp_path):
    tokenizer, path, text = Tokenizer.from_file(TOKENIZER), str(tmp_path / "tokenizer.json"), "one, two... été!"
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(),
                                                       pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    tokenizer.save(path)
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert TextEncoder(path).encode(text) == np.array(ids, dtype="<u4").tobytes() != ids_of(text)


def test_text_without_white_space_is_not_kept():
    encoder = text_encoder(TOKENIZER)
    before, draw = sum(map(len, encoder)), random.Random(6)
    for _ in range(200):
        text = "".join(draw.choices("日本語のテキスト", k=200))
        assert encoder.encode(f"{text} end") == ids_of(f"{text} end")
    assert sum(map(len, encoder)) <= before + len("end")


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50), max_size=20))
def test_patterns_hold_the_histogram(histogram):
    patterns = packing.pack_histogram(histogram, 64)
    assert all(sum(lengths) <= 64 for lengths, _ in patterns)
    held = defaultdict(int)
    for lengths, count in patterns:
        for length in lengths:
            held[length] += count
    assert held == histogram


def test_packed_pieces_hold_every_token_once(spark, odd_docs, no_docs):
    rows = packing.pack_documents(odd_docs, TOKENIZER, end_id=2, capacity=512).collect()
    for i, text in enumerate(ODD_TEXTS):
        ids, at = ids_of(text) + b"\2\0\0\0", 0
        for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]):
            piece = ids[4 * at:4 * (at + r["length"])]
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids) // 4, zlib.crc32(piece))
            at += r["length"]
        assert 4 * at == len(ids)
    filled = defaultdict(list)
    for r in rows:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sorted(filled) == list(range(len(filled)))
    for pieces in filled.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 512
    assert packing.pack_documents(no_docs, TOKENIZER, end_id=2).count() == 0


def test_little_padding(spark, tables):
    rows = packing.pack_documents(tables("documents", "sf0.01"), TOKENIZER, end_id=2).collect()
    tokens = sum(r["length"] for r in rows)
    assert tokens / (4096 * len({r["sequence_id"] for r in rows})) > 0.95


def test_token_files_round_trip(spark, tmp_path, no_docs):
    keys = list(range(len(ODD_TEXTS)))
    random.Random(3).shuffle(keys)
    docs = make_docs(spark, ODD_TEXTS, keys).repartition(3)
    files = token_files.write_token_files(docs, str(tmp_path), TOKENIZER, end_id=1)
    rows = {r["doc_id"]: r for r in token_files.read_token_files(files, str(tmp_path)).collect()}
    start = 0
    for key, text in sorted(zip(keys, ODD_TEXTS)):
        ids = ids_of(text) + b"\1\0\0\0"
        assert tuple(rows[key]) == (key, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    name = files.orderBy("first_token").first()["file"]
    with open_file(str(tmp_path), name) as data:
        found = token_files.TokenFile(data)
        assert found.document(0).tobytes() == ids_of(ODD_TEXTS[keys.index(0)]) + b"\1\0\0\0"
        with pytest.raises(KeyError):
            found.document(-1)
    data = bytearray((tmp_path / name).read_bytes())
    data[6] ^= 255
    (tmp_path / "damaged").write_bytes(data)
    with open_file(str(tmp_path), "damaged") as stream, pytest.raises(Exception):
        token_files.TokenFile(stream).frame(0)
    assert token_files.store_tokens(no_docs, TOKENIZER, end_id=1).count() == 0


def test_null_keys_are_stored_first(spark):
    docs = make_docs(spark, ["b", "a", "c"], [5, None, 5])
    rows = token_files.store_tokens(docs, TOKENIZER, end_id=1).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 5, 5]


def best_cut(word, pieces, unknown):
    """The best score and fewest tokens over all ways to cut a word."""
    options = [(0.0, 0)] if not word else []
    for n in range(1, len(word) + 1):
        head = word[:n]
        if head in pieces:
            score, tokens = best_cut(word[n:], pieces, unknown)
            options.append((pieces[head] + score, tokens - 1))
    if word:
        size = len(word[0].encode())
        score, tokens = best_cut(word[1:], pieces, unknown)
        options.append((size * unknown + score, tokens - size))
    return max(options)


def test_trie_counts_like_all_cuts():
    pieces = {"▁": -5.0, "a": -3.0, "b": -3.0, "ab": -4.0, "▁a": -4.0, "bab": -6.0, "é": -6.0, "aa": -6.0}
    trie, random_, names = TokenTrie(pieces, max_words=50), random.Random(1), list(pieces)
    for _ in range(300):
        word = "".join(random_.choices("abéx", k=random_.randint(0, 7)))
        score, tokens = best_cut("▁" + word, pieces, trie.unknown)
        assert trie.count([[word], [], [word, word]]) == [-tokens, 0, -2 * tokens]
        found = trie.pieces(word)
        assert "".join("x" if i is None else names[i] for i in reversed(found)) == "▁" + word
        assert sum(trie.unknown if i is None else pieces[names[i]] for i in found) == pytest.approx(score)


def test_trie_keeps_little_of_unspaced_text():
    trie = TokenTrie({"▁": -5.0, "a": -3.0, "aa": -4.0})
    assert len(trie.pieces("a" * 200_001)) == 100_002
    assert trie.count([["a" * 200_001]]) == [1 + 100_001]
    assert len(trie.scores) <= 2 and not trie.terminal


def test_weights_are_learned_from_words(spark, no_docs):
    """Words made up from pieces of known probability give those back."""
    true = {"▁": 0.3, "ka": 0.25, "k": 0.05, "a": 0.1, "lo": 0.2, "kalo": 0.08, "o": 0.02}
    random_ = random.Random(5)
    texts = [" ".join("".join(random_.choices(list(true)[1:], list(true.values())[1:], k=2)) for _ in range(500))
             for _ in range(40)]
    words = count_words(make_docs(spark, [*texts, None, ""]))
    assert {r["word"]: r["n"] for r in words.collect()} == Counter(" ".join(texts).split())
    start = dict.fromkeys(true, math.log(1 / len(true)))
    learned = learn_weights(words, start, rounds=4)
    assert sum(map(math.exp, learned.values())) == pytest.approx(1)
    # The same words, each cut in its most probable way under the true weights.
    seen, trie, names = Counter(), TokenTrie({p: math.log(w) for p, w in true.items()}), list(true)
    for word, n in Counter(" ".join(texts).split()).items():
        for piece in trie.pieces(word):
            seen[names[piece]] += n
    assert all(math.exp(learned[p]) == pytest.approx(seen[p] / seen.total(), abs=0.01) for p in true)
    assert learn_weights(count_words(no_docs), start) == start


def test_counts_of_odd_texts(spark, odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in count_tokens(odd_docs, ranked_pieces(PIECES)).collect()}
    assert rows[0]["n_tokens"] == rows[1]["n_tokens"] == rows[2]["n_tokens"] == 0
    assert all(r["n_words"] == len((ODD_TEXTS[i] or "").split()) <= r["n_tokens"] for i, r in rows.items())
    assert count_tokens(no_docs, {}).count() == 0
