"""Normalise obfuscated spellings used to evade filters, such as homoglyphs and leetspeak."""

import re
import unicodedata

# Maps upper- and lowercase Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = {
    **dict(zip("авсԁеһніјкморԛѕтԝху", "abcdehhijkmopqstwxy", strict=True)),
    **dict(zip("αβεηικνορτυωχγ", "abenikvoptuwxy", strict=True)),
    **dict(zip("ΗΜΝΥΖıɑɡӏ", "hmnyziagl", strict=True)),
}
# Leetspeak digits. A 1 is ambiguous (i or l), so it is resolved during matching.
_DIGITS = dict(zip("0345789", "oeastbg", strict=True))
# Combining marks that remain after accented letters are composed, as in strikethrough text.
_COMBINING_MARKS = range(0x300, 0x370)
_SYMBOL_TO_LETTER = str.maketrans("$@!", "sai")
# Match symbols only where they cannot be punctuation: $ or $$ next to a letter, @ or ! in a word.
_LEET_SYMBOL_PATTERN = re.compile(
    r"[$@!](?:(?<=[^\W\d]\$)\$?(?!\$)|(?<=\$)(?<!\$\$)\$?(?=[^\W\d])|(?<=\w[@!])(?=[a-z\d]))"
)


class TextNormaliser(dict):
    """Normalises text, caching the translation of each character on first use."""

    def words(self, text: str) -> list[str]:
        """Split a text into lowercase words, replacing homoglyphs and leetspeak with letters.

        Width and font variants become plain letters, and invisible characters are removed. Accents
        are preserved because they distinguish words in most languages.
        """
        text = unicodedata.normalize("NFKC", text)
        text = _LEET_SYMBOL_PATTERN.sub(
            lambda match: match[0].translate(_SYMBOL_TO_LETTER), text
        )
        return text.translate(self).split()

    def __missing__(self, code_point: int) -> str | None:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category == "Cf" or code_point in _COMBINING_MARKS:
            replacement = None
        elif category[0] in "LNM":
            lower = _HOMOGLYPHS.get(character, character.lower()[0])
            replacement = _HOMOGLYPHS.get(lower) or _DIGITS.get(lower, lower)
        else:
            replacement = " "
        self[code_point] = replacement
        return replacement
