[{text:f} FOR f IN fields][list_position(names, '$1')]
