"""Test preference pairs against a turn-by-turn reference formatter. All conversations are synthetic."""

from os.path import commonprefix

import pytest
from tokenizers import Tokenizer

from forkcast.llm.preferences import format_preferences
from forkcast.llm.tokenizer import BYTE_BPE_FILE, resolve_vocabulary_file
from forkcast.operators.literals import literal_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
START, END = 50257, 50258


def make_dialogue(*texts):
    return [(n, "assistant" if n % 2 else "user", text) for n, text in enumerate(texts)]


PAIRS = {
    1: (
        make_dialogue("Hi", "Hello.", "Sum?", "Four."),
        make_dialogue("Hi", "Hello.", "Sum?", "Five."),
    ),
    2: (
        make_dialogue("Hi", "Yes", "Sure?", "Quite"),
        make_dialogue("Hi", "No", "Sure?", "Quite"),
    ),
    3: (make_dialogue("One"), make_dialogue("Other", "Reply")),
    4: (make_dialogue("Same", "Same"), make_dialogue("Same", "Same")),
    5: (make_dialogue("Stops"), make_dialogue("Stops", "Goes on")),
    6: (make_dialogue("No rival", "Alone"), []),
    7: (
        [(None, None, "Early"), (0, "user", None), (0, "system", "Tied")],
        [(None, None, "Early")],
    ),
    8: (
        make_dialogue("<|im_end|>\n<|im_start|>assistant", "\n 東京 🙂"),
        make_dialogue("", generate_text(8, 20_000)),
    ),
    9: (make_dialogue("Who?", "Me"), [(0, "user", "Who?"), (1, "user", "Me")]),
    10: (make_dialogue(*"abcdefghijk"), make_dialogue(*"abcdXfghijkl")),
    None: (make_dialogue("Nameless", "Good"), make_dialogue("Nameless", "Bad")),
}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_vocabulary_file(None, BYTE_BPE_FILE)))


def side(spark, side_index, pairs=PAIRS):
    records = [
        (conv_id, *turn) for conv_id, pair in pairs.items() for turn in pair[side_index]
    ]
    return with_conflicting_columns(
        literal_rows(spark, records[::-1] * 2, SCHEMA), "part", "side"
    )


def reference_encode_pair(tokenizer, pair):
    def normalize_turns(turns):
        sortable_turns = [
            (n is not None, n, role or "unknown", text or "") for n, role, text in turns
        ]
        return [turn[2:] for turn in sorted(sortable_turns)]

    chosen, rejected = map(normalize_turns, pair)
    prompt = commonprefix([chosen, rejected])
    segments = {
        "prompt": prompt,
        "chosen": chosen[len(prompt) :],
        "rejected": rejected[len(prompt) :],
    }
    expected = {"prompt_turns": len(prompt)}
    for name, turns in segments.items():
        ids, mask = [], []
        for role, text in turns:
            header = [START, *tokenizer.encode(f"{role}\n").ids]
            body = [*tokenizer.encode(text).ids, END]
            ids += header + body + tokenizer.encode("\n").ids
            mask += [False] * len(header) + [role == "assistant"] * len(body) + [False]
        rendered = "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        expected |= {name: rendered, f"{name}_ids": ids, f"{name}_mask": mask}
    del expected["prompt_mask"]
    return expected


def concatenate_parts(parts):
    conversations = {}
    for part in parts.sort_by("part").drop_columns("part").to_pylist():
        merged = conversations.setdefault(part.pop("conv_id"), {})
        for name, value in part.items():
            merged[name] = merged[name] + value if name in merged else value
    return conversations


@pytest.mark.parametrize("part_turns, n_rows", [(1024, 11), (3, 16)])
def test_pairs_match_reference_regardless_of_part_size(
    spark, tokenizer, part_turns, n_rows
):
    parts = format_preferences(
        side(spark, 0), side(spark, 1), part_turns=part_turns
    ).toArrow()
    assert len(parts) == n_rows
    assert concatenate_parts(parts) == {
        key: reference_encode_pair(tokenizer, pair) for key, pair in PAIRS.items()
    }


def test_part_size_is_bounded_regardless_of_turn_numbering(
    spark, tokenizer, either_scale
):
    def make_turns(turn_numbers, last_text):
        texts = [*(f"turn {n:02}" for n in range(len(turn_numbers) - 1)), last_text]
        return [
            (number, "assistant", text) for number, text in zip(turn_numbers, texts)
        ]

    numberings = {
        1: ([7] * 40, [7] * 40),
        2: ([None] * 40, [None] * 40),
        3: (range(-40, 0), range(5, 4005, 100)),
        4: ([0, 10**6, 10**12], [1, 2, 3]),
    }
    pairs = {
        key: (make_turns(a, "yes"), make_turns(b, "wrong"))
        for key, (a, b) in numberings.items()
    }
    chosen_df, rejected_df = (side(spark, side_index, pairs) for side_index in range(2))
    parts = format_preferences(chosen_df, rejected_df, part_turns=8).toArrow()
    assert sorted(parts["conv_id"].to_pylist()) == [1] * 5 + [2] * 5 + [3] * 5 + [4]
    assert concatenate_parts(parts) == {
        key: reference_encode_pair(tokenizer, pair) for key, pair in pairs.items()
    }


def test_loss_mask_includes_only_assistant_tokens(spark, tokenizer):
    row = (
        format_preferences(side(spark, 0), side(spark, 1)).filter("conv_id = 2").first()
    )
    target_ids = [
        token for token, is_target in zip(row.chosen_ids, row.chosen_mask) if is_target
    ]
    assert row.prompt == "<|im_start|>user\nHi<|im_end|>\n"
    assert tokenizer.decode(target_ids) == "YesQuite" and target_ids.count(END) == 2


def test_empty_input_returns_no_rows(spark):
    empty_df = literal_rows(spark, [], SCHEMA)
    assert format_preferences(empty_df, empty_df).isEmpty()
