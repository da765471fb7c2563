"""Write small PDF files for round-trip decoding tests."""

import hashlib
import zlib

from docgrid.sources.pdf_streams import PASSWORD_PADDING, rc4

FONT_SIZE = 7.5
_FILE_ID = bytes(range(16))
_OWNER = bytes(range(32))
_PERMISSIONS = -4

Page = list[tuple[float, float, str] | bytes]


def _encode_literal(text: str, octal: bool) -> bytes:
    def escape_byte(code: int) -> bytes:
        if code in b"()\\":
            return b"\\" + bytes([code])
        return (
            b"\\%03o" % code if code < 32 or (octal and code > 126) else bytes([code])
        )

    return b"".join(map(escape_byte, text.encode("cp1252")))


def _encode_page_item(item: tuple[float, float, str] | bytes, octal: bool) -> bytes:
    if isinstance(item, bytes):
        return item
    x, y, text = item
    return b"BT /F1 %g Tf %g %g Td (%s) Tj ET" % (
        FONT_SIZE,
        x,
        y,
        _encode_literal(text, octal),
    )


def write_pdf(
    pages: list[Page],
    *,
    compress: bool = False,
    octal: bool = False,
    password: str | None = None,
) -> bytes:
    """Build a PDF from (x, y, text) fragments and raw operators. Page objects are numbered in reverse page order."""
    page_object_ids = [2 * (len(pages) - i) + 2 for i in range(len(pages))]
    kids = b" ".join(b"%d 0 R" % object_id for object_id in page_object_ids)
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] >>" % kids,
        3: b"<< >>",
    }
    key, encryption_entries = None, b""
    if password is not None:
        padded_password = (password.encode("latin-1") + PASSWORD_PADDING)[:32]
        key = hashlib.md5(
            padded_password
            + _OWNER
            + _PERMISSIONS.to_bytes(4, "little", signed=True)
            + _FILE_ID
        ).digest()[:5]
        password_verifier = rc4(key, PASSWORD_PADDING).hex()
        objects[3] = (
            f"<< /Filter /Standard /V 1 /R 2 /P {_PERMISSIONS} /O <{_OWNER.hex()}> /U <{password_verifier}> >>".encode()
        )
        encryption_entries = (
            f"/Encrypt 3 0 R /ID [<{_FILE_ID.hex()}> <{_FILE_ID.hex()}>]".encode()
        )
    for object_id, page in zip(page_object_ids, pages):
        content = b"\n".join(_encode_page_item(item, octal) for item in page)
        content = zlib.compress(content) if compress else content
        if key:
            content = rc4(
                hashlib.md5(key + (object_id + 1).to_bytes(5, "little")).digest()[:10],
                content,
            )
        objects[object_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            object_id + 1
        )
        stream_filter = b"/Filter /FlateDecode" if compress else b""
        objects[object_id + 1] = b"<< /Length %d %s >>\nstream\n%s\nendstream" % (
            len(content),
            stream_filter,
            content,
        )

    body = bytearray(b"%PDF-1.4\n")
    xref_table = bytearray(b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1))
    for object_id in sorted(objects):
        xref_table += b"%010d 00000 n \n" % len(body)
        body += b"%d 0 obj\n%s\nendobj\n" % (object_id, objects[object_id])
    return bytes(
        body + xref_table
    ) + b"trailer\n<< /Root 1 0 R %s >>\nstartxref\n%d\n%%%%EOF\n" % (
        encryption_entries,
        len(body),
    )
