"""Texts that the corpus tests share."""

#: Made up for the tests: repeats, near copies, nulls, blanks, several scripts, one long text.
PROSE = " ".join(f"word{i} and{i % 7} the{i % 3}" for i in range(60))
TEXTS = [
    PROSE,
    PROSE,
    PROSE.replace("word30", "other"),
    None,
    "",
    " \n\t ",
    "one",
    "One",
    "İstanbul ΣΑΣ café  日本語　テスト\x00 <|endoftext|> don't",
    "first line\nfirst line\nsecond  line\n\nfirst line",
    "aaaa " * 3000,
]
