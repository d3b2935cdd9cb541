"""utxoscope: a PySpark analytics engine for UTXO (Bitcoin-style) chain data.

From raw block documents and bulk output dumps it resolves every input to the
output it spends, attributes addresses, and builds ledger tables with fees,
per-address balance histories, a money-flow graph and audits. Batch jobs and
Structured Streaming jobs share the same DataFrame operators.

Layout:
    functions/  column expressions (amounts, address derivation, height ranges)
    sources/    readers and writers (block documents, output dumps, the
                transaction log, ledger/balance/graph sinks, a node client)
    operators/  DataFrame -> DataFrame jobs (flatten, resolve, enrich, ledger,
                balances, graph, progress, audits, analytics)
    plans/      named end-to-end jobs over a folder of tables
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside tasks (pandas UDFs and grouped
# maps) are shipped by value, so executors need no installed copy of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
