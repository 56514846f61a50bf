"""Tests for held-out accuracy, obfuscated spelling and edge cases. All insults and low-quality text are synthetic."""

from __future__ import annotations

import random
import tracemalloc
import zlib
from itertools import product

import pytest

from flightstar.llm import jobs, toxicity
from flightstar.llm.deobfuscation import (
    NGRAM_ORDER,
    SYMBOLS,
    Deobfuscator,
    build_lattice,
    train_character_model,
)
from flightstar.llm.quality import score_quality, train_quality_model
from flightstar.llm.toxicity import score_toxicity, train_toxicity_model
from tests.builders import make_dataframe
from tests.compare import assert_same_table, to_sorted_tuples
from tests.llm.corpora import make_documents, read_input_table, words

LABEL_SCHEMA = {"doc_id": "bigint", "label": "int"}
NEUTRAL_WORDS = "you are such a good friend and we will meet in the old garden for tea at 10 or 11 with my mp3 player".split()
INSULTS = ["idiot", "stupid", "loser", "fool"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP!D!!": "stupid!!",
    "l0s3r": "loser",
    "1oser": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "stu-pid": "stupid",
    "stuuuuupid": "stupid",
    "fooooool": "fool",
    "1 d 1 0 t": "idiot",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
    "l000ser": "loser",
    "stuupid": "stupid",
    "iddiot": "idiot",
    "loserr": "loser",
    "ssttuuppiidd": "stupid",
}


def generate_neutral_text(rng, count=20):
    return " ".join(rng.choices(NEUTRAL_WORDS, k=count))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(7)
    rows = [
        (n, f"{generate_neutral_text(rng)} {'' if n % 3 else rng.choice(INSULTS)}")
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 3 == 0)) for n in range(300)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        make_documents(spark, [*rows, rows[0], (None, None)], "label"),
        make_dataframe(spark, labels, LABEL_SCHEMA),
    )


@pytest.mark.parametrize(
    ("job", "column", "fold", "folds", "threshold"),
    [
        (jobs.quality_scores, "quality", 1, 3, 0.5),
        (jobs.toxicity_scores, "toxic", 2, 4, 0.3),
    ],
)
def test_held_out_accuracy_without_label_leakage(
    spark, medium_dir, monkeypatch, job, column, fold, folds, threshold
):
    result = job(spark, medium_dir).toArrow()
    scores = result.to_pandas()
    assert (
        len(scores) == len(read_input_table(medium_dir, "documents"))
        and scores.score.between(0, 1).all()
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= threshold)).all()
    test_set = scores[scores.held_out].merge(
        read_input_table(medium_dir, "labels").to_pandas()
    )
    assert (test_set.predicted == test_set[column]).mean() >= 0.93

    original_read = jobs.read_corpus_table
    flip_label_expr = (
        f"if(crc32(string(doc_id)) % {folds} = {fold}, 1 - {column}, {column})"
    )

    def read_with_flipped_labels(spark, data_dir, name):
        df = original_read(spark, data_dir, name)
        return (
            df.selectExpr("doc_id", f"{flip_label_expr} AS {column}")
            if name == "labels"
            else df.repartition(3)
        )

    monkeypatch.setattr(jobs, "read_corpus_table", read_with_flipped_labels)
    assert_same_table(job(spark, medium_dir), result)


def test_obfuscated_insults_are_restored_and_detected(spark, toxicity_model):
    docs = make_documents(
        spark,
        [
            (n, f"You {obfuscated}, my friend")
            for n, obfuscated in enumerate(OBFUSCATED_INSULTS)
        ],
    )
    scored = to_sorted_tuples(
        score_toxicity(docs, toxicity_model), "doc_id", "restored", "score"
    )
    assert [restored for _, restored, _ in scored] == [
        f"you {insult}, my friend" for insult in OBFUSCATED_INSULTS.values()
    ]
    assert all(score > 0.9 for _, _, score in scored)


def test_restore_matches_decode_for_doubled_letters(toxicity_model):
    deobfuscator = Deobfuscator(toxicity_model.surprise)
    doubled = [
        word[: index + 1] + word[index:]
        for word in (*NEUTRAL_WORDS, *INSULTS)
        for index in range(len(word))
    ]
    assert deobfuscator.restore(doubled) == [
        deobfuscator.decode(word) for word in doubled
    ]


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(12)
    insults = [
        first + second for first, second in zip(words(rng, 600), words(rng, 600))
    ]
    rows = [
        (n, insults[n // 2 % len(insults)] if n % 2 else generate_neutral_text(rng, 3))
        for n in range(24_000)
    ]
    labels = make_dataframe(spark, [(n, n % 2) for n, _ in rows], LABEL_SCHEMA)
    model = train_toxicity_model(
        make_documents(spark, rows), labels, max_rows=len(rows)
    )
    assert score_toxicity(make_documents(spark, enumerate(insults)), model).where(
        "score > 0.9"
    ).count() == len(insults)
    assert (
        score_toxicity(make_documents(spark, enumerate(NEUTRAL_WORDS)), model)
        .where("score > 0.3")
        .count()
        == 0
    )


def test_training_does_not_collect_postings_for_every_common_word(spark, monkeypatch):
    rng = random.Random(13)
    common_words = words(rng, 1000)
    rows = [
        (n, " ".join([*rng.sample(common_words, 500), "" if n % 3 else "idiot"]))
        for n in range(1500)
    ]
    docs = make_documents(spark, rows)
    labels = make_dataframe(
        spark, [(n, int(n % 3 == 0)) for n, _ in rows], LABEL_SCHEMA
    )
    original_to_arrow = type(docs).toArrow
    collected_bytes = []

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        collected_bytes.append(table.nbytes)
        return table

    monkeypatch.setattr(type(docs), "toArrow", to_arrow_spy)
    model = train_toxicity_model(docs, labels)
    assert sum(collected_bytes) < 4 << 20
    scored = score_toxicity(
        make_documents(spark, enumerate([" ".join(common_words), "idiot"])), model
    )
    assert to_sorted_tuples(scored.selectExpr("doc_id", "score > 0.3")) == [
        (0, False),
        (1, True),
    ]


@pytest.mark.parametrize(
    ("limit", "size"), [("_PAGE_FEATURES", 4), ("_PAGE_HOLDERS", 60)]
)
def test_page_size_does_not_change_selected_features(spark, monkeypatch, limit, size):
    rng = random.Random(14)
    insults = rng.choices(["", *INSULTS], [200, 70, 20, 10, 4], k=300)
    docs = make_documents(
        spark,
        [
            (n, f"{generate_neutral_text(rng, 5)} {insult}")
            for n, insult in enumerate(insults)
        ],
    )
    labels = make_dataframe(
        spark,
        [(n, int(bool(insult) or n % 30 == 0)) for n, insult in enumerate(insults)],
        LABEL_SCHEMA,
    )
    baseline = train_toxicity_model(docs, labels)
    monkeypatch.setattr(toxicity, limit, size)
    paged = train_toxicity_model(docs, labels)
    assert len(baseline.cues) > len(INSULTS) and paged.leak == baseline.leak
    assert list(zip(paged.cues, paged.strengths)) == list(
        zip(baseline.cues, baseline.strengths)
    )


def test_character_model_peak_memory_is_under_twice_table_size(spark):
    docs = make_documents(spark, enumerate(NEUTRAL_WORDS))
    tracemalloc.start()
    try:
        surprisal_table = train_character_model(docs)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2 * surprisal_table.nbytes


def test_stem_is_toxic_only_when_shared_by_two_distinct_words(spark):
    rng = random.Random(11)
    texts = [
        " ".join(f"grumble{suffix}" for suffix in words(rng, 1 if n % 4 else 2))
        for n in range(120)
    ]
    labels = make_dataframe(
        spark, [(n, int(n % 4 == 0)) for n in range(120)], LABEL_SCHEMA
    )
    model = train_toxicity_model(make_documents(spark, enumerate(texts)), labels)
    scored = score_toxicity(
        make_documents(spark, enumerate(["grumbler grumbler", "grumbled, grumbles"])),
        model,
    )
    assert to_sorted_tuples(scored.selectExpr("doc_id", "score > 0.3")) == [
        (0, False),
        (1, True),
    ]


def test_restore_preserves_numbers_double_letters_and_punctuation(toxicity_model):
    text = "we will meet at 10, or 11.30! good mp3 player!!! 漢字 🙂"
    assert Deobfuscator(toxicity_model.surprise).restore([None, text, ""]) == [
        "",
        text,
        "",
    ]


@pytest.mark.parametrize(
    "stretch",
    [
        *(obfuscated.lower() for obfuscated in OBFUSCATED_INSULTS),
        "g00d",
        "a|7-ee",
        "wi11",
    ],
)
def test_viterbi_finds_minimum_cost_path(toxicity_model, stretch):
    deobfuscator = Deobfuscator(toxicity_model.surprise)

    def compute_path_cost(path):
        total = sum(penalty for _, penalty in path)
        context = 0
        for character in "".join(candidate for candidate, _ in path) + " ":
            ngram = context * SYMBOLS + deobfuscator.symbols[ord(character)]
            total += deobfuscator.surprise[ngram]
            context = ngram % SYMBOLS ** (NGRAM_ORDER - 1) if ngram % SYMBOLS else 0
        return total

    lattice = build_lattice(stretch)
    assert deobfuscator.best_path(lattice) == "".join(
        candidate for candidate, _ in min(product(*lattice), key=compute_path_cost)
    )


def test_toxicity_handles_edge_cases_and_insult_at_end_of_long_text(
    spark, toxicity_model
):
    long_text = generate_neutral_text(random.Random(8), 300_000)
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, long_text),
        (3, f"{long_text} idiot"),
        (4, "a1" * 5000 + " b" * 5000),
    ]
    scored = score_toxicity(
        make_documents(spark, rows, "score", "restored", "label"), toxicity_model
    )
    assert [
        row[1:]
        for row in to_sorted_tuples(scored.selectExpr("doc_id", "score > 0.3", "label"))
    ] == [(doc_id == 3, "mine") for doc_id, _ in rows]


def test_quality_handles_edge_cases_and_noise_at_end_of_long_text(spark):
    rng = random.Random(9)
    rows = [
        (n, generate_neutral_text(rng).replace(" ", " " if n % 2 else "### "))
        for n in range(100)
    ]
    labels = make_dataframe(
        spark, [*((n, n % 2) for n in range(101)), (1, None), (None, 1)], LABEL_SCHEMA
    )
    model = train_quality_model(
        make_documents(spark, [*rows, rows[0], (100, None)], "label"),
        labels,
        steps=1000,
    )

    clean_text = generate_neutral_text(rng, 70_000)
    texts = [None, "", "", clean_text, clean_text + clean_text.replace(" ", "### ") * 3]
    null_score, empty_score, duplicate_score, clean_score, noisy_score = (
        row.score
        for row in score_quality(
            make_documents(spark, [(1, text) for text in texts], "Score"), model
        ).collect()
    )
    assert (
        0 <= null_score == empty_score == duplicate_score <= 1
        and noisy_score < 0.5 < clean_score
    )


def test_models_trained_without_labels_return_default_scores(spark):
    docs = make_documents(spark, [(1, "some text")])
    labels = make_dataframe(spark, [], LABEL_SCHEMA)
    assert to_sorted_tuples(
        score_quality(docs, train_quality_model(docs, labels)), "score"
    ) == [(0.5,)]
    assert to_sorted_tuples(
        score_toxicity(docs, train_toxicity_model(docs, labels)), "score"
    ) == [(0.0,)]
