"""Deterministic branch assignment from the customer id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlens.config import BRANCHES


def branch_id(customer_id: str | Column, n_branches: int = BRANCHES.n_branches) -> Column:
    """'BR' + three digits of 1 + (SHA-256(UTF-8 id) as a 256-bit integer mod n).

    The 64-digit hex digest is too wide for any Spark integer type, so it
    is read as pieces of at most 15 hex digits (60 bits, safe in a long),
    p_0..p_4 from the left, and reduced with modular arithmetic:
    sum((p_i mod n) * (16^(digits after p_i) mod n)) mod n. A null id
    gives 'BR000'.

    Spark shares repeated parts of an expression, here the digest, only
    where they are always evaluated. Behind a condition on the id it would
    hash each id ten times, so the null comes last.
    """
    if not 1 <= n_branches < 2**31:
        raise ValueError("n_branches must be between 1 and 2**31")
    cid = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    digest = F.sha2(cid, 256)
    total = F.lit(0).cast("long")
    start = 0
    while start < 64:
        width = min(15, 64 - start)
        piece = F.conv(F.substring(digest, start + 1, width), 16, 10).cast("long")
        weight = pow(16, 64 - start - width, n_branches)
        total = (total + (piece % n_branches) * F.lit(weight).cast("long")) % n_branches
        start += width
    index = (total + 1).cast("string")
    return F.coalesce(F.concat(F.lit("BR"), F.lpad(index, F.greatest(F.length(index), F.lit(3)), F.lit("0"))), F.lit("BR000"))
