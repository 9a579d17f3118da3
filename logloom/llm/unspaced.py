"""Scripts that put no spaces between words."""

#: Their characters, as ranges for a regular expression's set: Thai to Myanmar,
#: Khmer, ideographic signs, kana and Chinese characters.
UNSPACED = (
    "฀-႟ក-៿々-〇぀-ヿㇰ-ㇿ㐀-䶿一-鿿"
    "豈-﫿ｦ-ﾟ\U00020000-\U0003ffff"
)
