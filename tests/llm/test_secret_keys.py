"""Keys in all their wrappings.  Every key here is made up of random numbers."""

from __future__ import annotations

import base64
import random
import re

from tenderscope.llm.secrets import find_secrets, find_spans

RNG = random.Random(11)
NAME = bytes([6, 3, 43, 101, 112])


def part(tag: int, *content: bytes) -> bytes:
    data = b"".join(content)
    size = bytes([len(data)]) if len(data) < 128 else b"\x82" + len(data).to_bytes(2, "big")
    return bytes([tag]) + size + data


def number(size: int) -> bytes:
    return part(2, b"\x01" + RNG.randbytes(size))


def version(n: int = 0) -> bytes:
    return part(2, bytes([n]))


def named() -> bytes:
    return part(0x30, version(), part(0x30, NAME), part(4, part(4, RNG.randbytes(32))))


PRIVATE = {
    "named": named,
    "rsa": lambda: part(0x30, version(), *[number(k) for k in (256, 2, 256, 128, 128, 128, 128, 128)]),
    "curve": lambda: part(0x30, version(1), part(4, RNG.randbytes(32)), part(0xA0, NAME)),
    "protected": lambda: part(0x30, part(0x30, NAME, part(4, RNG.randbytes(8))), part(4, RNG.randbytes(64))),
    "openssh": lambda: b"openssh-key-v1\x00" + RNG.randbytes(90),
}
HARMLESS = {
    "public": lambda: part(0x30, part(0x30, NAME), part(3, b"\x00" + RNG.randbytes(32))),
    "public numbers": lambda: part(0x30, number(256), number(2)),
    "signature": lambda: part(0x30, number(31), number(31)),
    "public ssh": lambda: b"\x00\x00\x00\x0bssh-ed25519\x00\x00\x00\x20" + RNG.randbytes(32),
    "noise": lambda: RNG.randbytes(60),
}


def kinds(text):
    return [(kind, text[a:b]) for a, kind, b in find_spans(text) if kind in ("encoded_key", "key_block")]


def test_private_keys_in_every_alphabet():
    for make in PRIVATE.values():
        for _ in range(60):
            data = make()
            for encoded in (base64.b64encode(data).decode(), base64.urlsafe_b64encode(data).decode(), data.hex()):
                assert kinds(f"key: {encoded}, end") == [("encoded_key", encoded)]
    plain = base64.b64encode(named()).decode()
    assert kinds(f'"{plain}_old"') == [("encoded_key", plain)]


def test_public_keys_and_signatures_are_no_secrets():
    for make in HARMLESS.values():
        for _ in range(60):
            encoded = base64.b64encode(make()).decode()
            assert kinds(f"{encoded} -----BEGIN PUBLIC KEY-----\n{encoded}\n-----END PUBLIC KEY-----") == []


def test_key_blocks():
    body = lambda data: "\n".join(re.findall(".{1,64}", base64.b64encode(data).decode()))
    block = lambda name, text: f"-----BEGIN {name}-----\n{text}\n-----END {name}-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0011\n\n"
    found = [block("PRIVATE KEY", body(named())), block("ENCRYPTED PRIVATE KEY", body(PRIVATE["protected"]())), block("RSA PRIVATE KEY", headers + body(RNG.randbytes(640)))]
    for text in found:
        assert ("key_block", text) in kinds(f"a {text} b")
    assert kinds(block("RSA PRIVATE KEY", body(RNG.randbytes(640)))) == []


def test_base_spans_against_plain_scanning(spark):
    # Leftmost matches of random texts, found by trying every start.
    def scan(text):
        out, letters = [], "abcdef0123456789"
        at = 0
        while at < len(text):
            end = at
            while end < len(text) and text[end] in letters:
                end += 1
            if end - at >= 24:
                out.append(("hex", at, end))
            at = max(end, at + 1)
        at = 0
        while (at := text.find("AKIA", at)) >= 0:
            end = at + 4
            while end < len(text) and (text[end].isdigit() or "A" <= text[end] <= "Z"):
                end += 1
            if end - at >= 20:
                out.append(("access", at, end))
            at = end if end > at + 4 else at + 4
        return sorted(out)

    texts = ["".join(RNG.choice(["AKIA", "A1B2C3D4", "0a1b2c3d", "é ", "f" * 9, "Z"]) for _ in range(40)) for _ in range(200)]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert all(sorted(tuple(s) for s in r.spans if s.kind in ("hex", "access")) == scan(texts[r.doc_id]) for r in rows)
    assert find_secrets(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
