import random
import subprocess
import sys
from collections import Counter, defaultdict, deque
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stallbook.llm.packing import (
    CREDIT_UNITS,
    Schedule,
    pack_documents,
    assemble_sequences,
)
from stallbook.llm.queries import tokenizer_file
from stallbook.llm.tokens import Encoder
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.support import rows_of

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　.,!?<>'0aZé字\U0001f600\x00",
    *["  ", "\n\n", "'s", "'re", "'l", "word", " the", "<|endoftext|>"],
]


def round_robin(schedule, queues):
    """Reference implementation of deficit round-robin that yields one token at a time."""
    pending = list(map(deque, queues))
    deficits = [0] * len(queues)
    while any(pending):
        for queue_index, queue in enumerate(pending):
            deficits[queue_index] += schedule.quanta[queue_index]
            while queue and deficits[queue_index] >= CREDIT_UNITS:
                deficits[queue_index] -= CREDIT_UNITS
                yield queue.popleft()


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@given(
    st.lists(
        st.tuples(
            st.floats(0.01, 1), st.lists(st.integers(1, 40), min_size=1, max_size=5)
        ),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 24),
)
@settings(deadline=None)
def test_closed_form_schedule_matches_sequential_round_robin(sources, window):
    weights, lengths = zip(*sources)
    schedule = Schedule.of(window, list(weights), list(map(sum, lengths)))
    docs = [
        (q, sum(sizes[:n]), size)
        for q, sizes in enumerate(lengths)
        for n, size in enumerate(sizes)
    ]
    queues = [[] for _ in sources]
    for doc_index, (queue_index, _, size) in enumerate(docs):
        queues[queue_index] += [(doc_index, token) for token in range(size)]

    tokens_by_position = {}
    for doc_index, start, length, position in zip(*schedule.pieces(*np.array(docs).T)):
        assert 0 < length <= window - position % window
        tokens_by_position.update(
            {position + i: (doc_index, start + i) for i in range(length)}
        )
    assert tokens_by_position == dict(enumerate(round_robin(schedule, queues)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr("stallbook.llm.tokens._REMEMBERED_BYTES", 2000)
    monkeypatch.setattr("stallbook.llm.tokens._BYTES_AT_ONCE", 5000)
    tokenizer_json = Path(tokenizer_file()).with_name(name).read_text(encoding="utf-8")
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 20)))
        for _ in range(4000)
    ]
    encoder = Encoder(tokenizer_json)
    encoded = encoder.encode(pa.array(texts, pa.binary())).to_pylist()
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoded] == [
        e.ids for e in expected
    ]
    assert encoder.encode(pa.array([b"", b""])).to_pylist() == [b"", b""]


def test_encoder_releases_unused_memory():
    script = """
import pyarrow as pa
from stallbook.llm.queries import tokenizer_file
from stallbook.llm.tokens import Encoder

def resident_kb():
    return int(open("/proc/self/status").read().partition("RssAnon:")[2].split()[0])

encoder = Encoder(open(tokenizer_file(), encoding="utf-8").read())
encoder.encode(pa.array([b"a b c d " * 1000] * 1000))
held = resident_kb()
pa.default_memory_pool().release_unused()
print(held - resident_kb())
"""
    repo_root = Path(__file__).parents[2]
    assert (
        int(subprocess.check_output([sys.executable, "-c", script], cwd=repo_root))
        < 16_000
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    sources = rng.choices(["web", "books", "code"], [5, 3, 2], k=60)
    rows = [
        (n, prose(rng, rng.randint(1, 300)), source) for n, source in enumerate(sources)
    ]
    return [
        *rows,
        (100, prose(rng, 6000), "web"),
        (101, "tiny", "rare"),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def pieces(spark, rows):
    return pack_documents(documents(spark, rows), tokenizer_file(), window=256)


def test_pieces_fill_windows_and_reconstruct_every_document(rows, pieces):
    sorted_pieces = sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    total_tokens = 0
    partial_docs = defaultdict(list)
    completed_docs = Counter()
    for piece in sorted_pieces:
        assert divmod(total_tokens, 256) == (piece.sequence_id, piece.offset)
        assert (
            0 < piece.length == len(unpack_token_ids(piece.ids)) <= 256 - piece.offset
        )
        total_tokens += piece.length
        ids = partial_docs[piece.source]
        assert piece.start == len(ids)
        ids += unpack_token_ids(piece.ids)
        if len(ids) == piece.doc_tokens:
            completed_docs[piece.doc_id, tuple(partial_docs.pop(piece.source))] += 1
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert completed_docs == Counter(
        (i, (*tokenizer.encode(text or "").ids, 0)) for i, text, _ in rows
    )

    windows = rows_of(assemble_sequences(pieces, 256, pad_id=7))
    tokens = [token for piece in sorted_pieces for token in unpack_token_ids(piece.ids)]
    assert [
        token for *_, ids in windows for token in unpack_token_ids(ids)
    ] == tokens + [7] * (-total_tokens % 256)


def test_windows_match_corpus_source_proportions_by_default(pieces):
    counts = pieces.toPandas().pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    target = 256 * counts.sum() / counts.sum().sum()
    assert (counts[:-1] - target).abs().max().max() < 4


def test_mixture_weights_hold_without_drift_until_a_source_is_exhausted(spark, rows):
    mixture = {"web": 1, "books": 1, "code": 1}
    docs = documents(spark, [row for row in rows if row[2] in mixture])
    packed = pack_documents(docs, tokenizer_file(), 80, mixture).toPandas()
    counts = packed.pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
    mixed_windows = counts[: counts.sum().min() * 3 // 80]
    assert len(mixed_windows) > 100
    assert (mixed_windows - 80 / 3).cumsum().abs().max().max() < 3


def test_packing_is_independent_of_partitioning(spark, rows, pieces):
    shuffled = documents(spark, rows[::-1]).repartition(5)
    assert rows_of(pack_documents(shuffled, tokenizer_file(), window=256)) == rows_of(
        pieces
    )


def test_empty_input_yields_no_pieces_and_zero_weight_raises(spark):
    assert pack_documents(documents(spark, []), tokenizer_file()).collect() == []
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), tokenizer_file(), mixture={"web": 0})
