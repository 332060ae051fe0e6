"""Names and vocabularies of the flow data model."""

from __future__ import annotations

# Attack classes by class id (0-9), as the labelled flow data names them.
CLASS_NAMES = [
    "analysis",
    "backdoor",
    "dos",
    "exploits",
    "fuzzers",
    "generic",
    "normal",
    "reconnaissance",
    "shellcode",
    "worms",
]
NUM_CLASSES = len(CLASS_NAMES)
NORMAL_CLASS = CLASS_NAMES.index("normal")

# Label spellings that name the same class.
LABEL_ALIASES = {"backdoors": "backdoor"}

# The 49 flow columns in catalog order.
FLOW_COLUMNS = [
    "srcip", "sport", "dstip", "dsport", "proto", "state", "dur", "sbytes",
    "dbytes", "sttl", "dttl", "sloss", "dloss", "service", "Sload", "Dload",
    "Spkts", "Dpkts", "swin", "dwin", "stcpb", "dtcpb", "smeansz", "dmeansz",
    "trans_depth", "res_bdy_len", "Sjit", "Djit", "Stime", "Ltime", "Sintpkt",
    "Dintpkt", "tcprtt", "synack", "ackdat", "is_sm_ips_ports", "ct_state_ttl",
    "ct_flw_http_mthd", "is_ftp_login", "ct_ftp_cmd", "ct_srv_src", "ct_srv_dst",
    "ct_dst_ltm", "ct_src_ltm", "ct_src_dport_ltm", "ct_dst_sport_ltm",
    "ct_dst_src_ltm", "attack_cat", "Label",
]

# Raw label column and binary label column.
LABEL_TEXT = "attack_cat"
BINARY_LABEL = "Label"

# Columns parsed leniently as numbers and mean-imputed during cleaning.
DIRTY_NUMERIC = [
    "sport", "dsport", "ct_ftp_cmd", "Ltime", "Stime", "sbytes", "dbytes",
    "Spkts", "Dpkts", "Sload", "Dload", "Sjit", "Djit", "tcprtt", "synack", "ackdat",
]

# Columns whose nulls mean "none" and become 0.
ZERO_FILLED = ["ct_flw_http_mthd", "is_ftp_login"]

# Address, port and categorical columns removed before modelling.
ADDRESS_AND_CATEGORY = ["srcip", "sport", "dstip", "dsport", "proto", "state", "service"]

# Also removed for the neural presets: TCP sequence bases and timestamps.
# The window columns ``swin``/``dwin`` stay.
NEURAL_EXTRA_DROP = ["stcpb", "dtcpb", "Stime", "Ltime"]

# Categorical columns that the one-hot preset encodes.
CATEGORICAL = ["proto", "state", "service"]

# Derived per-flow features, in the order they are appended.
DERIVED_FEATURES = [
    "duration", "byte_ratio", "pkt_ratio", "load_ratio", "jit_ratio", "tcp_setup_ratio",
]
