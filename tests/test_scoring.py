"""Scoring of file lines, requests and user models."""

import pytest


def test_fixed_weight_hash():
    import hashlib
    assert int(hashlib.md5(b"42:7").hexdigest()[:15], 16) == 378345120718761312
