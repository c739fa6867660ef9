"""Column expressions for decoding lines that Spark has read as raw bytes."""

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import decode, translate, try_validate_utf8, when

REPLACEMENT_CHAR = "\ufffd"


def decoded(line: Column, encoding: str) -> Column:
    """Decode a line, returning null if its bytes are invalid in the given encoding.

    The encoding must be UTF-8 or a single-byte extension of ASCII, such as ISO-8859-1 or
    windows-1252.
    """
    if codecs.lookup(encoding).name == "utf-8":
        return try_validate_utf8(line.cast("string"))
    decoding_table = _build_decoding_table(encoding)
    text = decode(line.cast("binary"), "ISO-8859-1")
    char_map = {
        chr(byte): char for byte, char in enumerate(decoding_table) if char != chr(byte)
    }
    if not char_map:
        return text
    text = translate(text, "".join(char_map), "".join(char_map.values()))
    return when(~text.contains(REPLACEMENT_CHAR), text)


def _build_decoding_table(encoding: str) -> list[str]:
    decoder_cls = codecs.getincrementaldecoder(encoding)
    characters = [decoder_cls("replace").decode(bytes([byte])) for byte in range(256)]
    if characters[:128] != list(map(chr, range(128))) or not all(characters):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
        )
    return characters
