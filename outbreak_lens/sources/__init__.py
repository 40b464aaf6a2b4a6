"""Raw inputs and outputs: table specs, staging, CSV and feed-line parsing, layouts, publishing."""
