"""Made-up odd texts that every text operator has to handle."""

ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces ", "tab\t\tand \n new\r\n\r\n line  \t x", "it's they'll we'd 'tis",
    "1234567 89.5% (x) --- ***", "été naïve ß ñ 東京都 🙂🙂  nbsp  wide  x", "x" * 5000, "a\x1c \x1c b \x85 c",
    "<|endoftext|> inside <|endoftext|>text", "same text", "same text", "word " * 3000, "\n\n\n", "a \nb \n c\n d  \te",
]
