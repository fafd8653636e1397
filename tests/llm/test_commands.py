"""Smoke tests for the corpus CLI commands, using the smallest sample dataset."""

import json
import os

import pytest

from ticklane.cli import main
from ticklane.llm.commands import COMMANDS
from ticklane.sources.dataset import table_path

COMMAND_OPTIONS = {
    "search": ["--queries={embeddings}", "--embeddings={embeddings}", "--k=1"],
    "dedupe": ["--documents={documents}", "--percent=90"],
    "toxicity": ["--documents={documents}", "--labels={labels}"],
    "language": ["--documents={documents}", "--examples={documents}"],
    "quality": ["--documents={documents}", "--labels={labels}"],
    "redact": ["--documents={documents}"],
    "decontaminate": ["--documents={documents}", "--benchmark={benchmark}"],
    "mix": ["--documents={documents}", "--weights={weights}"],
    "tokenize": [
        "--documents={documents}",
        "--tokenizer={tokenizer}",
        "--end-id=1",
        "--by-words",
    ],
    "audit-archives": ["--replicas={replicas}"],
}


@pytest.mark.parametrize("command", COMMAND_OPTIONS)
def test_command_writes_to_output_path(spark, tiny_dir, tmp_path, monkeypatch, command):
    monkeypatch.setattr("ticklane.cli.build_session", lambda name: spark)
    values = {
        name: table_path(tiny_dir, name)
        for name in ("documents", "labels", "benchmark", "embeddings")
    } | {
        "weights": json.dumps({"src0": 2, "src1": 1}),
        "tokenizer": os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        "replicas": json.dumps({"only": str(tmp_path)}),
    }
    main(
        [
            command,
            *(option.format(**values) for option in COMMAND_OPTIONS[command]),
            f"--output={tmp_path}/out",
        ],
        COMMANDS,
    )
    assert any(tmp_path.rglob("part-*"))
