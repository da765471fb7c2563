"""Extract page content streams from a PDF file. Spark has no built-in functions for this byte-level parsing.

Supports classic cross-reference tables, uncompressed and Flate streams, and revision 2 of the standard
security handler (ISO 32000-1, sections 7.5 and 7.6).
"""

import hashlib
import re
import zlib
from contextlib import suppress
from itertools import cycle, islice

# Password padding string defined by the PDF standard.
PASSWORD_PADDING = bytes.fromhex(
    "28bf4e5e4e758a4164004e56fffa01082e2e00b6d0683e802f0ca9fe6453697a"
)

# A page's raw content stream: (bytes, decryption key or None, whether it is compressed).
PackedStream = tuple[bytes, bytes | None, bool]


def rc4(key: bytes, data: bytes) -> bytes:
    state, j = list(range(256)), 0
    for i in range(256):
        j = (j + state[i] + key[i % len(key)]) % 256
        state[i], state[j] = state[j], state[i]
    keystream, j = bytearray(), 0
    for i in islice(cycle(range(256)), 1, len(data) + 1):
        j = (j + (state_i := state[i])) & 255
        state[i], state[j] = (state_j := state[j]), state_i
        keystream.append(state[(state_i + state_j) & 255])
    return (int.from_bytes(data) ^ int.from_bytes(keystream)).to_bytes(len(data))


def _find(pattern: bytes, data: bytes, start: int = 0) -> re.Match[bytes]:
    match = re.compile(pattern, re.DOTALL).search(data, start)
    if not match:
        raise ValueError(f"no match for {pattern!r}")
    return match


def _parse_reference(name: bytes, dictionary: bytes) -> int:
    return int(_find(name + rb"\s+(\d+)\s+\d+\s+R", dictionary)[1])


def _parse_hex_string(name: bytes, dictionary: bytes) -> bytes:
    return bytes.fromhex(
        _find(name + rb"[\s\[]*<([0-9A-Fa-f\s]*)>", dictionary)[1].decode()
    )


class _PdfFile:
    """Reads a PDF file's objects using its cross-reference table."""

    def __init__(self, data: bytes, trailer: bytes):
        self.data, self.trailer = data, trailer
        self.offsets: dict[int, int] = {}
        xref_table = _find(
            rb"xref\s(.*?)trailer", data, int(_find(rb"startxref\s+(\d+)", trailer)[1])
        )[1]
        object_number = 0
        for fields in map(bytes.split, xref_table.splitlines()):
            if len(fields) == 2:
                object_number = int(fields[0])
            elif fields:
                if fields[2] == b"n":
                    self.offsets[object_number] = int(fields[0])
                object_number += 1

    def _object(self, object_number: int) -> re.Match[bytes]:
        """Return the object's regex match. Group 2 is its dictionary; the match ends where its stream begins."""
        match = _find(
            rb"(\d+)\s+\d+\s+obj(.*?)(?:stream\r?\n|endobj)",
            self.data,
            self.offsets[object_number],
        )
        if int(match[1]) != object_number:
            raise ValueError(
                f"object {object_number} is not where the cross-reference table says"
            )
        return match

    def _follow(self, name: bytes, dictionary: bytes) -> bytes:
        return self._object(_parse_reference(name, dictionary))[2]

    def key(self, password: str) -> bytes | None:
        """Derive the file's encryption key, or return None if `password` is not the user password."""
        encrypt_dict = self._follow(b"/Encrypt", self.trailer)
        _find(rb"/R\s+2\b", encrypt_dict)
        if any(ord(character) > 255 for character in password):
            return None
        permissions = (
            int(_find(rb"/P\s+(-?\d+)", encrypt_dict)[1]) % 2**32
        ).to_bytes(4, "little")
        padded = (password.encode("latin-1") + PASSWORD_PADDING)[:32]
        key = hashlib.md5(
            padded
            + _parse_hex_string(b"/O", encrypt_dict)
            + permissions
            + _parse_hex_string(b"/ID", self.trailer)
        )
        key = key.digest()[:5]
        return (
            key
            if rc4(key, PASSWORD_PADDING) == _parse_hex_string(b"/U", encrypt_dict)
            else None
        )

    def _stream(self, object_number: int, key: bytes | None) -> PackedStream:
        match = self._object(object_number)
        end = match.end() + int(_find(rb"/Length\s+(\d+)", match[2])[1])
        _find(rb"\A\s*endstream", self.data[end : end + 16])
        object_key = (
            key
            and hashlib.md5(
                key + object_number.to_bytes(3, "little") + bytes(2)
            ).digest()[:10]
        )
        return self.data[match.end() : end], object_key, b"/Filter" in match[2]

    def pages(self, key: bytes | None) -> list[PackedStream]:
        page_tree = self._follow(b"/Pages", self._follow(b"/Root", self.trailer))
        page_refs = re.findall(
            rb"(\d+)\s+\d+\s+R", _find(rb"/Kids\s*\[(.*?)\]", page_tree)[1]
        )
        return [
            self._stream(_parse_reference(b"/Contents", self._object(int(ref))[2]), key)
            for ref in page_refs
        ]


def extract_page_streams(
    data: bytes, password: str | None = None
) -> tuple[str, bool, list[PackedStream]]:
    """Return (status, is_encrypted, raw page streams). The list of streams is empty unless the status is 'ok'.

    The other statuses are 'empty', 'unreadable', 'encrypted' (password required but not given) and 'wrong_password'.
    """
    if not data:
        return "empty", False, []
    if not (data.startswith(b"%PDF-") and data.rstrip(b"\r\n").endswith(b"%%EOF")):
        return "unreadable", False, []
    trailer = data[data.rfind(b"trailer") :]
    is_encrypted = re.search(rb"/Encrypt\b", trailer) is not None
    if is_encrypted and password is None:
        return "encrypted", True, []
    try:
        pdf = _PdfFile(data, trailer)
        key = pdf.key(password) if is_encrypted else None
        if is_encrypted and not key:
            return "wrong_password", True, []
        pages = pdf.pages(key)
    except (ValueError, LookupError, OverflowError, zlib.error):
        pages = []
    return "ok" if pages else "unreadable", is_encrypted, pages


def unpack(stream: bytes, key: bytes | None, is_compressed: bool) -> bytes | None:
    """Decrypt and decompress a page's content stream as needed. Return None if it is corrupt."""
    content = rc4(key, stream) if key else stream
    with suppress(zlib.error):
        return zlib.decompress(content) if is_compressed else content
