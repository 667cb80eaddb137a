"""tenderscope: screening public-procurement contracts for warning signs with Spark.

The package is a set of DataFrame-to-DataFrame operators.  A raw contract
table is typed and validated, every supplier, buyer, buyer-supplier pair and
procurement method is profiled, and each contract receives four risk
components (price anomaly, supplier concentration, contract splitting and low
competition) that blend into a GREEN / YELLOW / RED grade.  Reports, exports,
per-file scoring of uploaded CSV files and streaming ingestion build on the
same operators.
"""

from tenderscope.config import RiskConfig, DEFAULT_CONFIG

__all__ = ["RiskConfig", "DEFAULT_CONFIG"]
