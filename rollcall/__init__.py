"""rollcall: roster licence verification as Spark DataFrame jobs.

A fleet roster is checked against captured licence-registry answers (JSON
calls or HTML result pages): identifiers and birth dates are validated, each
row is joined to its current captured answer, the licences that fit the
driver's category are kept and resolved to one verdict and expiry, and
disagreements with the stored expiry are flagged. Results are written as
sharded CSV, collated into dated reports, optionally with column encryption.
"""

__all__ = ["rules"]
