import os

from tokenizers import Tokenizer

from prodlytics.llm.section_tokens import TOKENIZER_FILE, count_section_tokens
from tests.llm.test_token_files import texts


def test_counts_follow_the_library_offsets(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = [(i, t, 0) for i, t in enumerate([*texts(), "\n\n\n", "a\n\n\n\nb", "é\né"])]
    df = spark.createDataFrame(rows, "doc_id long, text string, counted int")
    crossed = 0
    for r in count_section_tokens(df, open(path).read()).collect():
        text = r.text or ""
        spans = library.encode(text, add_special_tokens=False).offsets
        lines, first = [x + "\n" for x in text.split("\n")[:-1]] + ([text.split("\n")[-1]] if text.split("\n")[-1] else []), 0
        want = []
        for line in lines:
            inside = [s for s in spans if first <= s[0] < first + len(line)]
            want.append((first, len(line), len(inside)))
            first += len(line)
        assert [tuple(s) for s in r.counted_.sections] == want
        assert r.counted_.n_tokens == len(spans) == sum(w[2] for w in want)
        crossed += r.counted_.n_crossing
    assert crossed > 0
    assert count_section_tokens(df.limit(0), open(path).read()).count() == 0
