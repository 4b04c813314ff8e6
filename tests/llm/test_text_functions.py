"""The parts of the corpus operators that need no Spark, against plain versions of themselves."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken

from callsight.llm import byte_bpe, neighbours, packing, private_data, toxicity
from callsight.llm.words import word_hashes

# Characters that word boundaries, letters and spaces of several kinds depend on.
ODD = " \n\t\r  'stlrST\x1c\x85\xa0 aÉé½²5٣!?,.%😀#_काßΣİ<|"


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def odd_texts(n: int, alphabet: str = ODD) -> list[str]:
    random.seed(4)
    return ["".join(random.choices(alphabet, k=random.randint(0, 14))) for _ in range(n)]


def test_byte_bpe_encodes_as_tiktoken_and_decodes_to_the_text(tokenizers):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    bpe = byte_bpe.ByteBpe(ranks)
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                                 mergeable_ranks={token: i for i, token in enumerate(ranks)})
    for text in odd_texts(20_000):
        assert bpe.encode(text) == expected.encode_ordinary(text)
        assert bpe.decode(bpe.encode(text)) == text.encode()


def test_word_tokenizer_equals_the_library_and_packing_keeps_every_id(tokenizers):
    with open(os.path.join(tokenizers, "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    texts = odd_texts(5_000)
    ids = words.encode(texts)
    for text, found in zip(texts, ids):
        assert found.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    packer, rows = packing.HarmonicPacker(0), []
    docs = [np.arange(n, dtype=np.int32) for n in [*range(1, 400, 7), 2048, 2049, 9000]]
    for i, tokens in enumerate(docs):
        rows += packer.add(i, tokens)
    rows += packer.finish()
    used = {}
    for doc, start, length, _, total, sequence, offset in sorted(rows, key=lambda r: (r[5], r[6])):
        assert total == len(docs[doc]) and offset == used.get(sequence, 0)
        used[sequence] = offset + length
    assert max(used.values()) <= packing.CAPACITY
    pieces = sorted((r[0], r[1], r[2]) for r in rows)
    for i, tokens in enumerate(docs):
        own = [(start, length) for doc, start, length in pieces if doc == i]
        assert [start for start, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) == len(tokens)


def test_private_data_equals_plain_patterns():
    def plain(text):
        spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
                  if all(int(part) < 256 for part in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()][::-1]
            luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0
            spans += [("card", *m.span())] * (13 <= len(digits) <= 19 and luhn)
        return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                        if 9 <= sum(c.isdigit() for c in m[0]) <= 15]

    anchors = private_data._anchors()
    random.seed(5)
    for _ in range(30_000):
        text = "".join(random.choices("01234567890123456789..--  ++@@ab(", k=random.randint(0, 40)))
        found = [span for span in private_data.parse_spans(text, anchors) if span[0] in private_data.BASE_KINDS]
        assert found == plain(text)


def test_word_hashes_tell_words_apart():
    texts = [text.encode() for text in odd_texts(3_000)]
    hashes, cuts = word_hashes(texts)
    words = [word for text in texts for word in text.split()]
    assert np.diff(cuts).tolist() == [len(text.split()) for text in texts]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def test_exact_neighbour_search_equals_brute_force_also_with_ties():
    vectors = np.random.default_rng(1).integers(-3, 4, (2_000, 8)).astype(float)
    vectors = vectors[np.abs(vectors).sum(axis=1) > 0]
    ids = np.random.default_rng(2).permutation(len(vectors))
    asks = ids % 50 == 0
    found = neighbours.search_shard(ids, vectors, ids[asks], vectors[asks], 10, 1.0)
    for query_id, query in zip(ids[asks], vectors[asks]):
        scores = vectors @ query
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:10]
        assert found[2][found[0] == query_id].tolist() == scores[best].tolist()


def test_grammar_tells_aimed_reported_and_negated_insults_apart():
    scorer = toxicity.ClauseScorer(set())
    kinds = dict(zip(toxicity.MATCHES, range(5)))
    for text, kind in [("What an idiot.", "I"), ("You are an idiot.", "a"), ("She is not an idiot.", "n"),
                       ("He said idiot.", "r"), ("I will hurt you.", None), ("You. An idiot.", "I")]:
        expected = [0] * 5
        if kind:
            expected[kinds[kind]] = 1
        assert scorer.matches(text) == expected, text
