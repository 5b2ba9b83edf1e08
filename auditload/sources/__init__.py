"""Reading tables, writing targets and ledger states, and the control-table DDL."""
