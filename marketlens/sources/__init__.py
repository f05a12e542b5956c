"""Sources and sinks: table formats, message encoding and search-document export."""
