import os
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from caremap.llm.token_files import WordEncoder, read_token_files, write_token_files
from caremap.session import new_workspace

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "a", "  two  spaces   three ", "tab\t x \n y\n\n  z", "x <|endoftext|> y", "é ñ　wide", "it's Bob's",
       "nb\u00a0 sp \u00a0ace", "a\x1c b \x1dc", "w" * 3000 + " v", "1 000 000, +1 (2)  ", "\n", " lead", "trail \n"]


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_by_word_equals_whole_texts(spark, mid_dir, whole):
    encode = WordEncoder(FILE, remembered=5000)
    rows = [r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("text").limit(300).collect()]
    for text in rows + [x or "" for x in ODD]:
        assert np.frombuffer(encode(text), encode.type).tolist() == whole(text)


def test_files_give_every_document_back(spark, texts, whole):
    docs = texts(ODD * 3)
    folder = new_workspace(spark, "token-test")
    index = write_token_files(docs, folder, FILE, end_id=2, length=16, files=4)
    found = sorted(tuple(r) for r in read_token_files(index, folder).collect())
    start, expected = 0, []
    for i, text in enumerate(ODD * 3):
        ids = np.array([*whole(text), 2], "<u4")
        expected.append((i + 1, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected
    names = {r.file for r in index.select("file").distinct().collect()}
    local = folder.removeprefix("file:")
    with pa.memory_map(f"{local}/{min(names)}") as source:
        table = pa.ipc.open_stream(source).read_all()
    assert table.schema.field("ids").type == pa.list_(pa.uint16(), 16)
    assert write_token_files(docs.filter("false"), folder, FILE, end_id=2).count() == 0


def test_a_worker_encodes_on_one_thread():
    code = f"""
import os
from caremap.llm.token_files import word_encoder
encode = word_encoder({FILE!r})
before = len(os.listdir("/proc/self/task"))
encode(" ".join(map(str, range(1000))))
print(len(os.listdir("/proc/self/task")) - before)
"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    run = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True)
    assert run.stdout.strip() == "0"
