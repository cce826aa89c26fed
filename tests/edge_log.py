"""A small hand-made honeypot log with the cases ingest must get right.

The addresses come from documentation ranges and the credentials are made
up for the test.
"""

EDGE_LINES = [
    '{"eventid":"cowrie.session.connect","session":"s1","src_ip":"198.51.100.7","timestamp":"2024-01-01T06:59:58.900000Z"}',
    '{"eventid":"cowrie.login.failed","session":"s1","src_ip":"198.51.100.7","timestamp":"2024-01-01T07:00:01.100000Z","username":"root","password":"123"}',
    '{"eventid":"cowrie.login.failed","session":"s1","src_ip":"198.51.100.7","timestamp":"2024-01-01T07:00:01.900000Z","username":"root","password":"123"}',
    '{"eventid":"cowrie.login.success","session":"s1","src_ip":"198.51.100.7","timestamp":"2024-01-01T07:00:02Z","username":"root","password":"toor"}',
    '{"eventid":"cowrie.command.input","session":"s1","src_ip":"198.51.100.7","timestamp":"2024-01-01T07:00:03Z","input":"uname -a"}',
    '{"eventid":"cowrie.command.input","session":"s1","src_ip":"198.51.100.7","timestamp":"2024-01-01T07:00:04Z","input":"id"}',
    '{"eventid":"cowrie.command.input","session":"s1","src_ip":"198.51.100.7","timestamp":"2024-01-01T07:00:05Z","input":"w"}',
    '{"eventid":"cowrie.session.closed","session":"s1","src_ip":"198.51.100.7","timestamp":"2024-01-01T07:00:09Z","duration":10.5}',
    '{"eventid":"cowrie.login.failed","session":"s2","src_ip":"198.51.100.7","timestamp":"2024-01-01T09:30:00Z"}',
    '{"eventid":"cowrie.client.version","session":"s3","src_ip":"203.0.113.9","timestamp":"2024-01-01T10:00:00Z"}',
    '{"eventid":"cowrie.session.connect","session":"s4","src_ip":"","timestamp":"2024-01-01T10:00:00Z"}',
    '{"eventid":"cowrie.session.connect","session":"s5","src_ip":"192.0.2.1","timestamp":"2024-01-01 10:00:00"}',
    '{"eventid":',
    '[]',
]


def edge_frame(spark, file_name="trap-01/cowrie.json"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
