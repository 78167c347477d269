"""greenmiles: a Spark ledger for low-carbon travel rewards.

Validates and loads members, transport modes, rewards, trips and hand-entered
credits; turns confirmed trips into avoided-CO2 and credit ledgers; settles
reward requests in arrival order against balances and limited stock; and
reports on balances, rankings and travel, in batch or from a stream.
"""

__version__ = "0.1.0"
