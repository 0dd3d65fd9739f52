"""Pseudonyms for IPv4 addresses that keep visible which addresses share a network."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwlens.functions import ipv4

PUBLISHED = ["dow", "event_date", "event_time", "policy", "protocol", "source", "dpt", "do_not_fragment"]


def with_pseudonyms(rows: DataFrame, secret: str) -> DataFrame:
    """``rows`` with a pseudonym, itself an address, in place of ``source``; NULL if that is no valid address.

    Whether a bit is flipped depends on the secret and all bits before it.
    Addresses that agree in exactly their first n bits therefore get
    pseudonyms that do so too. The bits before an octet choose a SHA-256
    digest. A bit within the octet has up to seven more before it, and each of
    these 255 cases has a bit of its own in the digest.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()
    number = F.col("_number")

    def before(bits: int) -> Column:
        return ipv4.prefix_of(number, F.lit(bits))

    digests = {f"_digest{at}": F.sha2(F.concat(F.lit(f"{key}{at}:"), before(8 * at).cast("string")).cast("binary"), 256) for at in range(4)}
    octets = []
    for at, digest in enumerate(digests):
        octet = before(8 * at + 8).bitwiseAND(F.lit(255)).cast("int")
        flips = F.lit(0)
        for bit in range(8):
            # 1, then 2 or 3, then 4 to 7, and so on: the octet's first bits with a one before them.
            case = F.call_function("shiftright", octet + F.lit(256), F.lit(8 - bit))
            digit = F.instr(F.lit("0123456789abcdef"), F.substr(F.col(digest), (case / 4).cast("int") + 1, F.lit(1))) - 1
            flip = F.call_function("shiftright", digit, case % 4).bitwiseAND(F.lit(1))
            flips = flips + flip * F.lit(128 >> bit)
        octets += [octet.bitwiseXOR(flips).cast("string"), F.lit(".")]
    numbered = rows.withColumn("_number", ipv4.ipv4_to_long(F.col("source")))
    return numbered.withColumns(digests).withColumn("source", F.concat(*octets[:-1])).drop("_number", *digests)


def anonymise(activity: DataFrame, secret: str) -> DataFrame:
    """Every packet with a pseudonym as its source, and without host name, id and batch.

    Each packet is converted on its own, without a shuffle. Who knows the
    secret can find the addresses again. A key made from it is part of the
    query plan, so keep plans and event logs of this job as safe as the secret.
    """
    return with_pseudonyms(activity.select(*PUBLISHED), secret)
