"""burnlink: reconcile pipeline gas nominations with the fuel burn power plants report.

The package rolls daily signed nominations up to monthly volume per location and
plant, aligns each plant's volume with its reported burn series, scores every
mapping by R-squared in one distributed plan, classifies it, keeps a ledger of
outcomes and builds the analyst review worklist.  Every job is a chain of
DataFrame operations, so Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
