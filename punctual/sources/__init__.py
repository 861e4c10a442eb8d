"""Reading the shipment tables, writing exports, saving and loading bundles."""
