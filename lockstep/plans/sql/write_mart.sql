SELECT * FROM $asset_universe
