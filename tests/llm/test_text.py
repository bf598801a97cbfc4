import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fundgauge.llm.text import Words
from tests.llm.corpus import shingles

TEXTS = st.lists(st.text("aAbé\0\xa0😀  \n\t\x0b", max_size=60), max_size=6)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_shingle_hashes_match_iff_shingles_match(texts):
    words = Words(pa.array(["skipped", *texts], pa.string()).slice(1))
    hashed_sets = [
        set(hashes) for hashes in words.shingle_sets(words.firsts, words.counts, 5)
    ]
    reference_sets = list(map(shingles, texts))
    overlaps = [
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    ]
    assert overlaps[0] == overlaps[1]


def test_long_word_hash_depends_on_every_byte():
    word = "abcdefgh" * 40
    variants = [
        word,
        word + "\0",
        *(word[:n] + "_" + word[n + 1 :] for n in range(len(word))),
    ]
    words = Words(pa.array(variants))
    assert len(set(words.phrases(words.firsts, 1))) == len(variants)
