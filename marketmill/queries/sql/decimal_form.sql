'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
